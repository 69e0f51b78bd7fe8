SELECT customer_segment, count(*) AS customers,
       count(*) FILTER (customer_id IN (SELECT customer_id FROM sales)) AS buyers,
       sum(lifetime_value)::DECIMAL(18, 2) AS total_value,
       avg(lifetime_value)::DECIMAL(30, 8)::DECIMAL(18, 2) AS avg_lifetime_value,
       median(lifetime_value::DOUBLE)::DECIMAL(30, 8)::DECIMAL(18, 2) AS median_lifetime_value
FROM {enrich_customers}
GROUP BY customer_segment
