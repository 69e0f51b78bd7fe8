SELECT month, monthname(min(sale_date)) AS month_name,
       (sum(total_amount) / count(DISTINCT coalesce(year, 0)) FILTER (total_amount IS NOT NULL))
           ::DECIMAL(30, 8)::DECIMAL(18, 2) AS avg_monthly_revenue,
       count(*) // nullif(count(DISTINCT year), 0) AS avg_monthly_transactions
FROM sales
GROUP BY month
