WITH sold AS (
    SELECT store_id, year, product_id, product_name, coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue
    FROM wide
    WHERE has_store AND has_product AND year IS NOT NULL
    GROUP BY ALL
)
SELECT store_id, year,
       row_number() OVER (PARTITION BY store_id, year ORDER BY revenue DESC, product_id)::INTEGER AS revenue_rank,
       product_id, product_name, revenue,
       (100 * revenue / nullif(sum(revenue) OVER (PARTITION BY store_id, year), 0))::DECIMAL(30, 8)::DECIMAL(18, 2)
           AS revenue_share_pct
FROM sold
QUALIFY revenue_rank <= 5
