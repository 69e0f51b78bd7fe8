SELECT category, sum(total_amount)::DECIMAL(18, 2) AS revenue,
       row_number() OVER (ORDER BY revenue DESC NULLS LAST, category NULLS FIRST)::INTEGER AS revenue_rank
FROM wide
GROUP BY category
QUALIFY revenue_rank <= 10
