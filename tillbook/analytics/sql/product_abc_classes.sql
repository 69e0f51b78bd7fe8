WITH earned AS (
    SELECT product_id, coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue, greatest(revenue, 0) AS counted
    FROM raw_products LEFT JOIN sales USING (product_id)
    GROUP BY product_id
),
ranked AS (
    SELECT *, row_number() OVER best AS revenue_rank, sum(counted) OVER best AS so_far, sum(counted) OVER () AS whole
    FROM earned
    WINDOW best AS (ORDER BY revenue DESC, product_id)
)
SELECT product_id, revenue, revenue_rank,
       (100 * so_far / nullif(whole, 0))::DECIMAL(30, 8)::DECIMAL(18, 2) AS cumulative_share_pct,
       CASE WHEN so_far - counted < 0.80 * whole THEN 'A' WHEN so_far - counted < 0.95 * whole THEN 'B' ELSE 'C' END
           AS abc_class
FROM ranked
