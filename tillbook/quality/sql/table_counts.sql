SELECT 'Customers' AS table_name, count(*) AS record_count FROM raw_customers
UNION ALL SELECT 'Products', count(*) FROM raw_products
UNION ALL SELECT 'Stores', count(*) FROM raw_stores
UNION ALL SELECT 'Transactions', count(*) FROM sales
UNION ALL SELECT 'Fact Sales', count(*) FROM wide
