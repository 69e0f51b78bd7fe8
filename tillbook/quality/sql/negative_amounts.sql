SELECT ingest_seq, transaction_id, sale_date AS transaction_date, customer_id, product_id, store_id,
       quantity, total_amount
FROM sales
WHERE total_amount < 0
