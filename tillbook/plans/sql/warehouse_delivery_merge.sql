WITH delivered AS (
    SELECT * FROM {ingest_transaction_csv} QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY record_id) = 1
),
merged_sales AS (
    SELECT customer_id, product_id, quantity, net_amount, total_amount FROM sales
    UNION ALL
    SELECT customer_id, product_id, quantity, net_amount, total_amount
    FROM delivered
    WHERE NOT EXISTS (SELECT 1 FROM sales WHERE sales.transaction_id IS NOT DISTINCT FROM delivered.transaction_id)
),
accounts AS (
    SELECT customer_id FROM raw_customers
    UNION SELECT customer_id FROM {ingest_customer_csv} WHERE customer_id IS NOT NULL
),
costs AS (
    SELECT product_id, cost_price
    FROM (
        SELECT NULL AS record_id, product_id, cost_price FROM raw_products
        UNION ALL
        SELECT record_id, fields[1], try_cast(fields[7] AS DECIMAL(18, 2))
        FROM {checked_csv_records}
        WHERE feed = 'products' AND is_good AND fields[1] IS NOT NULL
    )
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY record_id DESC NULLS LAST) = 1
),
merged AS (
    SELECT 'Customers' AS table_name, (SELECT count(*) FROM accounts) AS record_count, sum(total_amount) AS revenue,
           NULL AS profit
    FROM (SELECT coalesce(total_amount, 0) AS total_amount FROM accounts LEFT JOIN merged_sales USING (customer_id))
    UNION ALL SELECT 'Products', count(*), NULL, NULL FROM costs
    UNION ALL SELECT 'Stores', count(*), NULL, NULL FROM raw_stores
    UNION ALL
    SELECT unnest(['Transactions', 'Fact Sales']), count(*), sum(total_amount), sum(net_amount - quantity * cost_price)
    FROM merged_sales LEFT JOIN costs USING (product_id)
)
SELECT table_name, previous.record_count AS previous_count, merged.record_count,
       revenue::DECIMAL(18, 2) AS revenue, profit::DECIMAL(18, 2) AS profit
FROM merged JOIN {table_counts} AS previous USING (table_name)
