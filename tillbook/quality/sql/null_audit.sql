WITH cells AS (
    SELECT 'raw_transactions' AS table_name, *
    FROM (SELECT COLUMNS(* EXCLUDE (ingest_seq, received_at))::VARCHAR, 1 AS weight FROM raw_transactions
          UNION ALL BY NAME SELECT 0 AS weight)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
    UNION ALL
    SELECT 'raw_customers', *
    FROM (SELECT COLUMNS(*)::VARCHAR, 1 AS weight FROM raw_customers UNION ALL BY NAME SELECT 0 AS weight)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
    UNION ALL
    SELECT 'raw_products', *
    FROM (SELECT COLUMNS(*)::VARCHAR, 1 AS weight FROM raw_products UNION ALL BY NAME SELECT 0 AS weight)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
    UNION ALL
    SELECT 'raw_stores', *
    FROM (SELECT COLUMNS(*)::VARCHAR, 1 AS weight FROM raw_stores UNION ALL BY NAME SELECT 0 AS weight)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (weight))))
)
SELECT table_name, column_name,
       count(*) FILTER (weight = 1) AS row_count,
       count(*) FILTER (weight = 1 AND cell IS NULL) AS missing_values,
       count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_values
FROM cells
GROUP BY ALL
