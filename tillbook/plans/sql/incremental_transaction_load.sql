WITH arrivals AS (
    SELECT printf('%04d-Q%d', year(received_at), quarter(received_at)) AS batch, transaction_id,
           count(*) AS copies, min(ingest_seq) AS ingest_seq,
           min(min(ingest_seq)) OVER (
               PARTITION BY transaction_id ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS stored_before
    FROM raw_transactions
    GROUP BY batch, transaction_id
),
batches AS (
    SELECT batch, sum(copies)::BIGINT AS received_rows,
           count(*) FILTER (stored_before IS NULL) AS inserted_rows,
           count(*) FILTER (ingest_seq < stored_before) AS replaced_rows,
           received_rows - inserted_rows - replaced_rows AS ignored_rows
    FROM arrivals
    GROUP BY batch
),
kept AS (
    SELECT batches.batch, min(ingest_seq) AS ingest_seq
    FROM batches JOIN arrivals ON arrivals.batch <= batches.batch
    GROUP BY batches.batch, transaction_id
)
SELECT batches.*, count(*) AS stored_rows, sum(total_amount)::DECIMAL(18, 2) AS stored_revenue
FROM batches JOIN kept USING (batch) JOIN raw_transactions USING (ingest_seq)
GROUP BY ALL
