WITH copies AS (
    SELECT *, min(ingest_seq) OVER (PARTITION BY transaction_id) AS kept_ingest_seq FROM raw_transactions
),
versions AS (
    SELECT kept_ingest_seq, count(*) AS distinct_versions
    FROM (SELECT DISTINCT * EXCLUDE (ingest_seq, received_at) FROM copies)
    GROUP BY kept_ingest_seq
)
SELECT transaction_id, kept_ingest_seq, count(*) AS duplicates_removed, distinct_versions,
       sum(total_amount)::DECIMAL(18, 2) AS removed_amount
FROM copies JOIN versions USING (kept_ingest_seq)
WHERE ingest_seq > kept_ingest_seq
GROUP BY ALL
