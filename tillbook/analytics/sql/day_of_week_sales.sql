SELECT day_of_week, count(*) AS transaction_count,
       avg(total_amount)::DECIMAL(30, 8)::DECIMAL(18, 2) AS avg_transaction_value
FROM sales
GROUP BY ALL
