SELECT supplier,
       count(DISTINCT item.product_id) AS listed_products,
       count(DISTINCT wide.product_id) AS sold_products,
       count(DISTINCT region) AS regions,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS revenue,
       coalesce(sum(if(customer_segment = 'Gold', total_amount, 0)), 0)::DECIMAL(18, 2) AS gold_revenue
FROM raw_products AS item LEFT JOIN wide ON wide.product_id = item.product_id
GROUP BY supplier
