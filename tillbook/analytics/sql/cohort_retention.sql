WITH placed AS (
    SELECT *, date_trunc('month', min(sale_date) OVER (PARTITION BY customer_id)) AS cohort
    FROM sales
    WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       date_diff('month', cohort, date_trunc('month', sale_date))::INTEGER AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers,
       (100 * active_customers / cohort_size)::DECIMAL(30, 8)::DECIMAL(18, 2) AS retention_pct,
       sum(total_amount)::DECIMAL(18, 2) AS revenue
FROM placed JOIN (SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY cohort) USING (cohort)
GROUP BY cohort_month, months_since, cohort_size
