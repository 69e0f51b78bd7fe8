SELECT region, sum(total_amount)::DECIMAL(18, 2) AS revenue, count(*) AS transactions,
       (100 * revenue / nullif(sum(revenue) OVER (), 0))::DECIMAL(30, 8)::DECIMAL(18, 1) AS revenue_share_pct
FROM wide
GROUP BY region
