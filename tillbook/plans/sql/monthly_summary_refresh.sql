WITH early AS (
    SELECT ingest_seq, total_amount,
           CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d\d-\d\d') AND transaction_date >= '0001'
                THEN strftime(try_cast(transaction_date AS DATE), '%Y-%m') END AS year_month
    FROM raw_transactions
    WHERE received_at < TIMESTAMP '2024-12-01'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_seq) = 1
),
earlier AS (
    SELECT year_month, count(*) AS previous_transactions, sum(total_amount)::DECIMAL(18, 2) AS previous_revenue,
           list(ingest_seq ORDER BY ingest_seq) AS kept
    FROM early
    GROUP BY year_month
),
latest AS (
    SELECT year_month, count(*) AS total_transactions, count(DISTINCT customer_id) AS unique_customers,
           sum(total_amount)::DECIMAL(18, 2) AS total_revenue, list(ingest_seq ORDER BY ingest_seq) AS kept
    FROM sales
    GROUP BY year_month
)
SELECT latest.* EXCLUDE (kept), previous_transactions, previous_revenue,
       latest.kept IS DISTINCT FROM earlier.kept AS changed
FROM latest LEFT JOIN earlier ON earlier.year_month IS NOT DISTINCT FROM latest.year_month
