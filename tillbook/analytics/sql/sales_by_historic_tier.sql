SELECT year, held.version IS NOT NULL AS had_account, held.customer_segment AS historic_segment,
       count(*) AS transactions, count(DISTINCT sales.customer_id) AS customers,
       sum(total_amount)::DECIMAL(18, 2) AS revenue,
       avg(total_amount)::DECIMAL(30, 8)::DECIMAL(18, 2) AS avg_transaction_value
FROM sales
LEFT JOIN {customer_tier_history} AS held
       ON held.customer_id = sales.customer_id
      AND coalesce(valid_from, '-infinity') < sale_date AND sale_date <= coalesce(valid_to, 'infinity')
WHERE sale_date IS NOT NULL
GROUP BY ALL
