SELECT year, region, category, count(*) AS record_count, min(sale_date) AS first_date, max(sale_date) AS last_date,
       sum(total_amount)::DECIMAL(18, 2) AS revenue
FROM wide
GROUP BY ALL
