WITH timed AS (
    SELECT *, received_at::DATE - last_day(sale_date) AS delay,
           max(received_at::DATE) OVER () - last_day(sale_date) AS waited
    FROM sales
    WHERE sale_date IS NOT NULL
)
SELECT year_month, count(*) AS transactions, count(*) FILTER (delay > 0) AS late_transactions,
       coalesce(sum(total_amount) FILTER (delay > 0), 0)::DECIMAL(18, 2) AS late_revenue,
       (100 * count(*) FILTER (delay <= 0) / nullif(count(*) FILTER (waited >= 0), 0))
           ::DECIMAL(30, 8)::DECIMAL(18, 2) AS received_pct_day_0,
       (100 * count(*) FILTER (delay <= 7) / nullif(count(*) FILTER (waited >= 7), 0))
           ::DECIMAL(30, 8)::DECIMAL(18, 2) AS received_pct_day_7,
       (100 * count(*) FILTER (delay <= 30) / nullif(count(*) FILTER (waited >= 30), 0))
           ::DECIMAL(30, 8)::DECIMAL(18, 2) AS received_pct_day_30
FROM timed
GROUP BY year_month
