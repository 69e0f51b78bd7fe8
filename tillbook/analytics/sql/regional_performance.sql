SELECT region, count(DISTINCT store_id) AS num_stores, count(*) AS total_transactions,
       sum(total_amount)::DECIMAL(18, 2) AS total_revenue,
       sum(profit)::DECIMAL(18, 2) AS total_profit,
       avg(total_amount)::DECIMAL(30, 8)::DECIMAL(18, 2) AS avg_transaction_value,
       (100 * total_profit / nullif(total_revenue, 0))::DECIMAL(30, 8)::DECIMAL(18, 2) AS profit_margin_pct
FROM wide
GROUP BY region
