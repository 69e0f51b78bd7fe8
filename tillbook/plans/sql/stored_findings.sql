WITH profile AS (SELECT * FROM {dataset_profile})
SELECT 'checks' AS section, table_name AS subject, check_name AS finding, check_count::DECIMAL(18, 2) AS figure,
       NULL::DATE AS date_value
FROM {data_quality_report}
UNION ALL SELECT 'dates', column_name, 'malformed_count', malformed_count::DECIMAL(18, 2), NULL FROM {parse_dates}
UNION ALL SELECT 'tables', table_name, 'record_count', record_count::DECIMAL(18, 2), NULL FROM {table_counts}
UNION ALL
SELECT 'profile', 'Transactions',
       unnest(['unique_customers', 'unique_products', 'unique_stores', 'total_revenue', 'avg_transaction_value']),
       unnest([unique_customers, unique_products, unique_stores, total_revenue, avg_transaction_value])::DECIMAL(18, 2),
       NULL
FROM profile
UNION ALL
SELECT 'profile', 'Transactions', unnest(['earliest_date', 'latest_date']), NULL, unnest([earliest_date, latest_date])
FROM profile
