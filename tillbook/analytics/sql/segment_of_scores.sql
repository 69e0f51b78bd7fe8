-- The segment of each of the 125 combinations of scores.
SELECT code // 25 + 1 AS r_score, code // 5 % 5 + 1 AS f_score, code % 5 + 1 AS m_score,
       CASE WHEN least(r_score, f_score, m_score) >= 4 THEN 'Champions'
            WHEN least(r_score, f_score) >= 3 THEN 'Loyal Customers'
            WHEN r_score >= 4 THEN 'Promising'
            WHEN f_score >= 3 THEN 'At Risk'
            WHEN r_score <= 2 THEN 'Lost'
            ELSE 'Regular' END AS segment
FROM range(125) AS codes (code)
