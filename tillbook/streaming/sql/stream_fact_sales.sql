SELECT ingest_seq, transaction_id, sale_date AS transaction_date, customer_segment, category, region,
       total_amount, profit
FROM wide
