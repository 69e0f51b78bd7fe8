SELECT segment, count(*) AS customer_count,
       avg(monetary_value)::DECIMAL(30, 8)::DECIMAL(18, 2) AS avg_lifetime_value,
       sum(monetary_value)::DECIMAL(18, 2) AS total_segment_value
FROM {rfm_scores}
GROUP BY ALL
