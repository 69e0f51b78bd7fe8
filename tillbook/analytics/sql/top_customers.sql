SELECT customer_id, customer_name, total_purchases, lifetime_value,
       row_number() OVER (ORDER BY lifetime_value DESC, customer_id)::INTEGER AS value_rank
FROM {enrich_customers}
QUALIFY value_rank <= 10
