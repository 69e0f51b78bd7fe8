SELECT record_id, fields[1] AS transaction_id, try_cast(fields[2] AS DATE) AS transaction_date,
       fields[3] AS transaction_time, fields[4] AS customer_id, fields[5] AS product_id, fields[6] AS store_id,
       try_cast(fields[7] AS INTEGER) AS quantity,
       try_cast(fields[8] AS DECIMAL(18, 2)) AS unit_price,
       try_cast(fields[9] AS DECIMAL(18, 2)) AS gross_amount,
       try_cast(fields[10] AS INTEGER) AS discount_percentage,
       try_cast(fields[11] AS DECIMAL(18, 2)) AS discount_amount,
       try_cast(fields[12] AS DECIMAL(18, 2)) AS net_amount,
       try_cast(fields[13] AS DECIMAL(18, 2)) AS tax_amount,
       try_cast(fields[14] AS DECIMAL(18, 2)) AS total_amount,
       fields[15] AS payment_method
FROM {checked_csv_records}
WHERE feed = 'transactions' AND is_good
