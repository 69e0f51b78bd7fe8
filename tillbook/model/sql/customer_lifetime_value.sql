SELECT customer_id,
       count(transaction_id) AS total_purchases,
       coalesce(sum(total_amount), 0)::DECIMAL(18, 2) AS lifetime_value,
       min(sale_date) AS first_purchase,
       max(sale_date) AS last_purchase,
       (last_purchase - first_purchase)::INTEGER AS customer_tenure_days
FROM sales
WHERE customer_id IS NOT NULL
GROUP BY customer_id
