WITH unlisted AS (
    SELECT 'customer_id' AS foreign_key, customer_id AS id, total_amount FROM wide WHERE NOT has_customer
    UNION ALL SELECT 'product_id', product_id, total_amount FROM wide WHERE NOT has_product
    UNION ALL SELECT 'store_id', store_id, total_amount FROM wide WHERE NOT has_store
),
listed AS (
    SELECT 'customer_id' AS master_key, customer_id AS listed_id FROM raw_customers
    UNION ALL SELECT 'product_id', product_id FROM raw_products
    UNION ALL SELECT 'store_id', store_id FROM raw_stores
)
SELECT foreign_key, id, listed_id, count(*) AS transactions, sum(total_amount)::DECIMAL(18, 2) AS revenue
FROM unlisted JOIN listed ON foreign_key = master_key AND upper(trim(id, ' ')) = upper(trim(listed_id, ' '))
GROUP BY foreign_key, id, listed_id
QUALIFY count(*) OVER (PARTITION BY foreign_key, id) = 1
