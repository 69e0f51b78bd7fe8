WITH counts AS (
    SELECT 'raw_transactions' AS table_name, transaction_id AS id, count(*) AS n FROM raw_transactions GROUP BY id
    UNION ALL SELECT 'raw_customers', customer_id, count(*) FROM raw_customers GROUP BY customer_id
    UNION ALL SELECT 'raw_products', product_id, count(*) FROM raw_products GROUP BY product_id
    UNION ALL SELECT 'raw_stores', store_id, count(*) FROM raw_stores GROUP BY store_id
    UNION ALL SELECT 'customer_updates', customer_id, count(*) FROM customer_updates GROUP BY customer_id
    UNION ALL SELECT 'product_prices', product_id, count(*) FROM product_prices GROUP BY product_id
)
SELECT table_name, key_column,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS null_keys,
       count(id) FILTER (n > 1) AS duplicate_keys,
       coalesce(max(n) FILTER (id IS NOT NULL), 0) AS max_rows_per_key,
       null_keys + duplicate_keys = 0 AS is_unique
FROM (
    VALUES ('raw_transactions', 'transaction_id'), ('raw_customers', 'customer_id'), ('raw_products', 'product_id'),
           ('raw_stores', 'store_id'), ('customer_updates', 'customer_id'), ('product_prices', 'product_id')
) AS checked (table_name, key_column)
LEFT JOIN counts USING (table_name)
GROUP BY table_name, key_column
