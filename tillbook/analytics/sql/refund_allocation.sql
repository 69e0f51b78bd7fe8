-- The units in hand are a level. A step down between two levels undoes the step up just before it.
WITH moves AS (
    SELECT ingest_seq, customer_id, product_id, sale_date, quantity,
           sum(quantity) OVER (PARTITION BY customer_id, product_id ORDER BY sale_date, quantity < 0, ingest_seq) AS level
    FROM sales
    WHERE quantity <> 0 AND customer_id IS NOT NULL AND product_id IS NOT NULL AND sale_date IS NOT NULL
),
steps AS (
    SELECT *, top - lag(top) OVER (PARTITION BY customer_id, product_id ORDER BY top) AS units
    FROM (SELECT DISTINCT customer_id, product_id, unnest([level, level - quantity]) AS top FROM moves)
),
crossings AS (
    SELECT *, lag(ingest_seq) OVER in_turn AS purchase_seq, lag(sale_date) OVER in_turn AS bought
    FROM moves JOIN steps USING (customer_id, product_id)
    WHERE top > least(level, level - quantity) AND top <= greatest(level, level - quantity)
    WINDOW in_turn AS (PARTITION BY customer_id, product_id, top ORDER BY sale_date, quantity < 0, ingest_seq)
)
SELECT ingest_seq AS refund_seq, purchase_seq, customer_id, product_id, sum(units)::BIGINT AS units,
       (sale_date - bought)::INTEGER AS days_held
FROM crossings
WHERE quantity < 0
GROUP BY ALL
UNION ALL
SELECT ingest_seq, NULL, customer_id, product_id, -quantity::BIGINT, NULL
FROM sales
WHERE quantity < 0 AND (customer_id IS NULL OR product_id IS NULL OR sale_date IS NULL)
