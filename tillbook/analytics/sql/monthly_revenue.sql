SELECT year, month, sum(total_amount)::DECIMAL(18, 2) AS revenue
FROM sales
WHERE sale_date IS NOT NULL
GROUP BY ALL
