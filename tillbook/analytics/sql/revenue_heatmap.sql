SELECT month,
       sum(if(year = 2022, total_amount, NULL))::DECIMAL(18, 2) AS revenue_2022,
       sum(if(year = 2023, total_amount, NULL))::DECIMAL(18, 2) AS revenue_2023,
       sum(if(year = 2024, total_amount, NULL))::DECIMAL(18, 2) AS revenue_2024
FROM sales
WHERE sale_date IS NOT NULL
GROUP BY month
