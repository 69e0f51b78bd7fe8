WITH examined AS (
    SELECT 'transaction_date' AS source, transaction_date AS written, sale_date AS parsed FROM sales
    UNION ALL SELECT 'registration_date', registration_date, registered FROM customers
    UNION ALL SELECT 'opening_date', opening_date, opened FROM stores
)
SELECT column_name,
       count(parsed) AS parsed_count,
       count(source) - count(written) AS null_count,
       count(written) - count(parsed) AS malformed_count,
       min(parsed) AS earliest_date,
       max(parsed) AS latest_date,
       malformed_count = 0 AS passes
FROM (VALUES ('transaction_date'), ('registration_date'), ('opening_date')) AS checked (column_name)
LEFT JOIN examined ON source = column_name
GROUP BY column_name
