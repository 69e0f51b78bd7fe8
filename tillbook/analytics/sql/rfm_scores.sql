WITH scored AS (
    SELECT customer_id,
           (DATE '2024-12-31' - min(sale_date))::INTEGER AS recency_days,
           count(transaction_id) AS frequency,
           sum(total_amount)::DECIMAL(18, 2) AS monetary_value,
           ntile(5) OVER (ORDER BY recency_days DESC NULLS LAST, customer_id NULLS FIRST)::INTEGER AS r_score,
           ntile(5) OVER (ORDER BY frequency, customer_id NULLS FIRST)::INTEGER AS f_score,
           ntile(5) OVER (ORDER BY monetary_value NULLS FIRST, customer_id NULLS FIRST)::INTEGER AS m_score
    FROM sales
    GROUP BY customer_id
)
SELECT scored.*, segment
FROM scored JOIN {segment_of_scores} USING (r_score, f_score, m_score)
