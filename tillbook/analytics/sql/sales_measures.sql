SELECT ['year+region+category', 'year+region', 'year+category', 'year', 'region+category', 'region', 'category', 'all']
           [grouping(year, region, category) + 1] AS grouped_by,
       year, region, category,
       sum(total_amount)::DECIMAL(18, 2) AS total_revenue,
       sum(profit)::DECIMAL(18, 2) AS total_profit,
       if(sum(net_amount) <> 0, 100 * sum(profit) / sum(net_amount), 0)::DECIMAL(30, 8)::DECIMAL(18, 2)
           AS profit_margin_pct,
       avg(total_amount)::DECIMAL(30, 8)::DECIMAL(18, 2) AS avg_transaction_value,
       count(transaction_id) AS transaction_count
FROM wide
GROUP BY CUBE (year, region, category)
HAVING count(*) > 0
