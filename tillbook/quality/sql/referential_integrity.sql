WITH invalid AS (
    SELECT 'customer_id' AS foreign_key, customer_id AS id, total_amount FROM wide WHERE NOT has_customer
    UNION ALL SELECT 'product_id', product_id, total_amount FROM wide WHERE NOT has_product
    UNION ALL SELECT 'store_id', store_id, total_amount FROM wide WHERE NOT has_store
)
SELECT checked.foreign_key,
       count(invalid.foreign_key) AS invalid_references,
       count(invalid.foreign_key) - count(id) AS null_references,
       count(DISTINCT id) AS unknown_keys,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS affected_revenue
FROM (VALUES ('customer_id'), ('product_id'), ('store_id')) AS checked (foreign_key)
LEFT JOIN invalid ON invalid.foreign_key = checked.foreign_key
GROUP BY checked.foreign_key
