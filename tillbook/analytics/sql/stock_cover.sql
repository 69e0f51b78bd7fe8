WITH demand AS (
    SELECT product_id, stock_quantity, coalesce(sum(quantity), 0)::BIGINT AS units_sold
    FROM raw_products
    LEFT JOIN (SELECT * FROM sales WHERE sale_date BETWEEN '2024-10-03' AND '2024-12-31') USING (product_id)
    GROUP BY product_id, stock_quantity
)
SELECT *,
       CASE WHEN units_sold > 0 AND stock_quantity IS NOT NULL
            THEN 90 * greatest(stock_quantity, 0)::BIGINT // units_sold END AS days_of_cover,
       CASE WHEN stock_quantity IS NULL THEN 'unknown'
            WHEN units_sold <= 0 THEN 'no demand'
            WHEN stock_quantity <= 0 THEN 'sold out'
            WHEN days_of_cover < 30 THEN 'reorder'
            ELSE 'covered' END AS stock_status
FROM demand
