SELECT count(DISTINCT customer_id) AS unique_customers,
       count(DISTINCT product_id) AS unique_products,
       count(DISTINCT store_id) AS unique_stores,
       min(sale_date) AS earliest_date,
       max(sale_date) AS latest_date,
       sum(total_amount)::DECIMAL(18, 2) AS total_revenue,
       avg(total_amount)::DECIMAL(30, 8)::DECIMAL(18, 2) AS avg_transaction_value
FROM sales
