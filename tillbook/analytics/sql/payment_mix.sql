SELECT payment_method, count(*) AS transaction_count, sum(total_amount)::DECIMAL(18, 2) AS revenue,
       (100 * count(*) / (SELECT count(*) FROM sales))::DECIMAL(30, 8)::DECIMAL(18, 1) AS transaction_share_pct
FROM sales
GROUP BY payment_method
