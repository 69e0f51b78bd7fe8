SELECT product_id, product_name, category, brand, count(transaction_id) AS units_sold,
       sum(total_amount)::DECIMAL(18, 2) AS total_revenue,
       sum(profit)::DECIMAL(18, 2) AS total_profit,
       avg(profit_margin)::DECIMAL(30, 8)::DECIMAL(18, 2) AS avg_margin_pct,
       row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_id)::INTEGER AS revenue_rank
FROM wide
WHERE has_product
GROUP BY product_id, product_name, category, brand
QUALIFY revenue_rank <= 10
