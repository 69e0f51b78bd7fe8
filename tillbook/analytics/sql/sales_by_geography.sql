SELECT CASE grouping(store_state, store_city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'region' END AS geo_level,
       region, store_state AS state, store_city AS city,
       sum(total_amount)::DECIMAL(18, 2) AS total_revenue,
       sum(profit)::DECIMAL(18, 2) AS total_profit,
       if(sum(net_amount) <> 0, 100 * sum(profit) / sum(net_amount), 0)::DECIMAL(30, 8)::DECIMAL(18, 2)
           AS profit_margin_pct,
       avg(total_amount)::DECIMAL(30, 8)::DECIMAL(18, 2) AS avg_transaction_value,
       count(transaction_id) AS transaction_count
FROM wide
GROUP BY region, ROLLUP (store_state, store_city)
