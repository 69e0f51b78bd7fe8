SELECT transaction_id, sale_date AS transaction_date, transaction_time, customer_id, product_id, store_id,
       quantity, unit_price, gross_amount, discount_percentage, discount_amount, net_amount, tax_amount,
       total_amount, payment_method, moment AS transaction_datetime, year, month, quarter, day_of_week,
       weekofyear(sale_date)::INTEGER AS week_of_year, cost_price,
       (cost_price * quantity)::DECIMAL(18, 2) AS cost_total, profit, profit_margin
FROM wide
