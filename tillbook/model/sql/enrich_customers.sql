SELECT customers.* EXCLUDE (registered) REPLACE (registered AS registration_date),
       coalesce(total_purchases, 0) AS total_purchases,
       coalesce(lifetime_value, 0) AS lifetime_value,
       first_purchase, last_purchase, customer_tenure_days
FROM customers LEFT JOIN {customer_lifetime_value} USING (customer_id)
