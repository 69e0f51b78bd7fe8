WITH paused AS (
    SELECT *, moment > lag(moment) OVER timeline + INTERVAL 30 MINUTES AS after_pause
    FROM sales
    WHERE moment IS NOT NULL AND customer_id IS NOT NULL AND store_id IS NOT NULL
    WINDOW timeline AS (PARTITION BY customer_id, store_id ORDER BY moment, ingest_seq)
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY customer_id, store_id ORDER BY moment) AS visit
    FROM paused
)
SELECT customer_id, store_id, min(moment) AS visit_start, max(moment) AS visit_end, count(*) AS transactions,
       sum(total_amount)::DECIMAL(18, 2) AS revenue
FROM numbered
GROUP BY customer_id, store_id, visit
