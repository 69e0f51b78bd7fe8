SELECT segment, customer_count
FROM {rfm_segments}
