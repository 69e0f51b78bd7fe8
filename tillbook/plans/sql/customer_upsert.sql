WITH deciding AS (
    SELECT *
    FROM customer_updates
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT *, NULL::BIGINT AS last_update_id FROM raw_customers ANTI JOIN deciding USING (customer_id)
UNION ALL
SELECT * EXCLUDE (update_id, changed_at, is_deleted), update_id FROM deciding WHERE NOT is_deleted
