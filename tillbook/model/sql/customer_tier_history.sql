WITH events AS (
    SELECT customer_id, NULL::TIMESTAMP AS changed_at, false AS is_deleted, customer_segment FROM raw_customers
    UNION ALL
    SELECT customer_id, changed_at, is_deleted, customer_segment
    FROM customer_updates
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
),
turns AS (
    SELECT *
    FROM events
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
    QUALIFY is_deleted
         OR lag(is_deleted, 1, true) OVER timeline
         OR lag(customer_segment) OVER timeline IS DISTINCT FROM customer_segment
),
periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST) AS valid_to
    FROM turns
)
SELECT customer_id,
       row_number() OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)::INTEGER AS version,
       customer_segment, changed_at AS valid_from, valid_to
FROM periods
WHERE NOT is_deleted
