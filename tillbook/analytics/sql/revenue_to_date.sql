WITH daily AS (SELECT store_id, sale_date, sum(total_amount) AS takings FROM sales GROUP BY ALL),
calendar AS (
    SELECT store_id, unnest((SELECT list(DISTINCT sale_date) FROM sales WHERE sale_date IS NOT NULL)) AS date
    FROM raw_stores
)
SELECT calendar.store_id, date,
       coalesce(sum(if(sale_date = date, takings, 0)), 0)::DECIMAL(18, 2) AS revenue,
       coalesce(sum(if(sale_date >= date_trunc('month', date), takings, 0)), 0)::DECIMAL(18, 2) AS month_to_date,
       coalesce(sum(if(sale_date >= date_trunc('year', date), takings, 0)), 0)::DECIMAL(18, 2) AS year_to_date,
       coalesce(sum(if(sale_date >= date - 27, takings, 0)), 0)::DECIMAL(18, 2) AS trailing_28_days
FROM calendar LEFT JOIN daily ON daily.store_id = calendar.store_id AND sale_date BETWEEN date - 366 AND date
GROUP BY ALL
