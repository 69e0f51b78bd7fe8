WITH scored AS (
    SELECT closing, customer_id,
           ntile(5) OVER (PARTITION BY closing ORDER BY max(sale_date), customer_id) AS r_score,
           ntile(5) OVER (PARTITION BY closing ORDER BY count(transaction_id), customer_id) AS f_score,
           ntile(5) OVER (PARTITION BY closing ORDER BY coalesce(sum(total_amount), 0), customer_id) AS m_score
    FROM sales JOIN (VALUES (2023), (2024)) AS closings (closing) ON year <= closing
    WHERE customer_id IS NOT NULL
    GROUP BY closing, customer_id
),
moves AS (
    SELECT coalesce(max(segment) FILTER (closing = 2023), 'New') AS from_segment,
           max(segment) FILTER (closing = 2024) AS to_segment
    FROM scored JOIN {segment_of_scores} USING (r_score, f_score, m_score)
    GROUP BY customer_id
)
SELECT from_segment, to_segment, count(*) AS customer_count
FROM moves
GROUP BY ALL
