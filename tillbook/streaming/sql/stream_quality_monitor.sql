SELECT arrived.received_at::DATE AS received_date,
       count(*) AS received_rows,
       count(*) - count(wide.ingest_seq) AS duplicate_rows,
       count(*) FILTER (wide.total_amount < 0) AS negative_amounts,
       count(wide.transaction_date) - count(sale_date) AS malformed_dates,
       count(*) FILTER (NOT has_customer) AS invalid_customers,
       count(*) FILTER (NOT has_product) AS invalid_products,
       count(*) FILTER (NOT has_store) AS invalid_stores
FROM raw_transactions AS arrived LEFT JOIN wide ON wide.ingest_seq = arrived.ingest_seq
GROUP BY received_date
