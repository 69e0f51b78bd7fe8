SELECT category, count(*) AS total_transactions,
       sum(total_amount)::DECIMAL(18, 2) AS revenue,
       sum(profit)::DECIMAL(18, 2) AS profit,
       (100 * revenue / nullif(sum(revenue) OVER (), 0))::DECIMAL(30, 8)::DECIMAL(18, 2) AS revenue_share_pct,
       avg(profit_margin)::DECIMAL(30, 8)::DECIMAL(18, 2) AS avg_margin_pct
FROM wide
GROUP BY category
