SELECT nullif(transaction_id, '') AS transaction_id, sale_date AS transaction_date, year, month, quarter, day_of_week,
       nullif(COLUMNS(['customer_id', 'product_id', 'store_id']), ''),
       quantity, unit_price, gross_amount, discount_percentage, discount_amount, net_amount, tax_amount,
       total_amount, profit, profit_margin, nullif(payment_method, '') AS payment_method
FROM wide
