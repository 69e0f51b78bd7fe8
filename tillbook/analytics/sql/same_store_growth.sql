WITH yearly AS (SELECT store_id, year, coalesce(sum(total_amount), 0) AS takings FROM sales GROUP BY ALL)
SELECT region, yearly.year, count(*) AS comparable_stores,
       sum(yearly.takings)::DECIMAL(18, 2) AS revenue,
       sum(earlier.takings)::DECIMAL(18, 2) AS prev_revenue,
       (100 * (revenue - prev_revenue) / nullif(prev_revenue, 0))::DECIMAL(30, 8)::DECIMAL(18, 2) AS growth_pct,
       (sum(yearly.takings) FILTER (store_size_sqft > 0) / sum(store_size_sqft) FILTER (store_size_sqft > 0))
           ::DECIMAL(30, 8)::DECIMAL(18, 2) AS revenue_per_sqft
FROM stores
JOIN yearly USING (store_id)
JOIN yearly AS earlier ON earlier.store_id = yearly.store_id AND earlier.year = yearly.year - 1
WHERE opened <= make_date(earlier.year, 1, 1)
GROUP BY region, yearly.year
