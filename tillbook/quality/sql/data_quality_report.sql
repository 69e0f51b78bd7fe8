WITH audited AS {null_audit}
SELECT table_name, 'records' AS check_name, max(row_count) AS check_count FROM audited GROUP BY table_name
UNION ALL
SELECT table_name, 'missing_values', sum(missing_values)::BIGINT FROM audited GROUP BY table_name
UNION ALL
SELECT 'raw_transactions', *
FROM (
    SELECT (SELECT count(*) FROM raw_transactions) - count(*) AS duplicates_removed,
           count(*) FILTER (total_amount < 0) AS negative_amounts,
           count(*) FILTER (NOT has_customer) AS invalid_customers,
           count(*) FILTER (NOT has_product) AS invalid_products,
           count(*) FILTER (NOT has_store) AS invalid_stores
    FROM wide
) UNPIVOT (check_count FOR check_name IN (COLUMNS(*)))
