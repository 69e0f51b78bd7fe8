SELECT unnest(list_filter([
           CASE WHEN store_id = 'STORE007' THEN 'store_id' END,
           CASE WHEN customer_id = 'CUST000012' THEN 'customer_id' END,
           CASE WHEN product_id = 'PROD00007' THEN 'product_id' END,
           CASE WHEN sale_date = DATE '2024-11-30' THEN 'transaction_date' END
       ], lambda name: name IS NOT NULL)) AS lookup_column,
       transaction_id, sale_date AS transaction_date, customer_id, product_id, store_id, quantity, total_amount, profit
FROM wide
