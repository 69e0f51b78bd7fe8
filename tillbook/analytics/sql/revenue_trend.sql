SELECT year_month AS month, sum(total_amount)::DECIMAL(18, 2) AS revenue, sum(profit)::DECIMAL(18, 2) AS profit
FROM wide
GROUP BY year_month
