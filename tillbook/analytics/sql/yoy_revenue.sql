WITH months AS (
    SELECT date_trunc('month', sale_date) AS began, sum(total_amount)::DECIMAL(18, 2) AS takings
    FROM sales
    GROUP BY began
)
SELECT strftime(began, '%Y-%m') AS year_month,
       takings AS current_revenue,
       earlier AS prev_year_revenue,
       (100 * (takings - earlier) / nullif(earlier, 0))::DECIMAL(30, 8)::DECIMAL(18, 2) AS yoy_growth_pct,
       (takings - earlier)::DECIMAL(18, 2) AS revenue_change
FROM months JOIN (SELECT began + INTERVAL 1 YEAR AS began, takings AS earlier FROM months) USING (began)
WHERE earlier IS NOT NULL
QUALIFY row_number() OVER (ORDER BY began DESC) <= 12
