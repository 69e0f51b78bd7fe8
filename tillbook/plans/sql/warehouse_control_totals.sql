SELECT 'Customers' AS table_name, count(*) AS record_count, sum(lifetime_value)::DECIMAL(18, 2) AS revenue,
       NULL::DECIMAL(18, 2) AS profit
FROM {enrich_customers}
UNION ALL SELECT 'Products', count(*), NULL, NULL FROM raw_products
UNION ALL SELECT 'Stores', count(*), NULL, NULL FROM raw_stores
UNION ALL
SELECT unnest(['Transactions', 'Fact Sales']), count(*), sum(total_amount)::DECIMAL(18, 2), sum(profit)::DECIMAL(18, 2)
FROM wide
