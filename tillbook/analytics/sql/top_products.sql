SELECT product_name, total_revenue AS revenue, substring(product_name, 1, 40) AS product_short, revenue_rank
FROM {product_ranking}
