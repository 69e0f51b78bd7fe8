SELECT store_id, date_trunc('hour', moment) AS hour_start, count(*) AS transactions,
       sum(total_amount)::DECIMAL(18, 2) AS revenue,
       count(*) FILTER (received_at > moment + INTERVAL 24 HOURS) AS late_transactions
FROM sales
WHERE moment IS NOT NULL
GROUP BY ALL
