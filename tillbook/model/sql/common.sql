-- Tables shared by all cross-check statements.
--
-- DuckDB divides decimals as doubles. The statements therefore cast a quotient to eight places first,
-- which puts a true half back exactly on the half, and only then round it.
WITH sales AS (
    SELECT *,
           CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d\d-\d\d') AND transaction_date >= '0001'
                THEN try_cast(transaction_date AS DATE) END AS sale_date,
           CASE WHEN regexp_full_match(transaction_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN sale_date + try_cast(transaction_time AS TIME) END AS moment,
           year(sale_date)::INTEGER AS year,
           month(sale_date)::INTEGER AS month,
           quarter(sale_date)::INTEGER AS quarter,
           dayname(sale_date) AS day_of_week,
           strftime(sale_date, '%Y-%m') AS year_month
    FROM raw_transactions
    WHERE ingest_seq IN (SELECT min(ingest_seq) FROM raw_transactions GROUP BY transaction_id)
),
customers AS (
    SELECT *,
           CASE WHEN regexp_full_match(registration_date, '\d{4}-\d\d-\d\d') AND registration_date >= '0001'
                THEN try_cast(registration_date AS DATE) END AS registered
    FROM raw_customers
),
stores AS (
    SELECT *,
           CASE WHEN regexp_full_match(opening_date, '\d{4}-\d\d-\d\d') AND opening_date >= '0001'
                THEN try_cast(opening_date AS DATE) END AS opened
    FROM raw_stores
),
wide AS (
    SELECT sales.*,
           buyer.customer_id IS NOT NULL AS has_customer,
           buyer.customer_segment, buyer.city AS customer_city, buyer.state AS customer_state,
           item.product_id IS NOT NULL AS has_product,
           item.product_name, item.category, item.subcategory, item.brand, item.cost_price,
           shop.store_id IS NOT NULL AS has_store,
           shop.region, shop.state AS store_state, shop.city AS store_city,
           (net_amount - quantity * item.cost_price)::DECIMAL(18, 2) AS profit,
           (100 * profit / nullif(net_amount, 0))::DECIMAL(30, 8)::DECIMAL(18, 2) AS profit_margin
    FROM sales
    LEFT JOIN raw_customers AS buyer ON buyer.customer_id = sales.customer_id
    LEFT JOIN raw_products AS item ON item.product_id = sales.product_id
    LEFT JOIN raw_stores AS shop ON shop.store_id = sales.store_id
)
