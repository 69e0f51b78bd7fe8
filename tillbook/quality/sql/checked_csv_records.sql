-- Every delivered record with its fields, whether its file's header fits and whether it is good.
WITH feeds (feed, header, dates, integers, amounts) AS (
    VALUES ('transactions',
            'transaction_id,transaction_date,transaction_time,customer_id,product_id,store_id,quantity,unit_price,'
            || 'gross_amount,discount_percentage,discount_amount,net_amount,tax_amount,total_amount,payment_method',
            [2], [7, 10], [8, 9, 11, 12, 13, 14]),
           ('customers',
            'customer_id,customer_name,email,phone,address,city,state,zip_code,registration_date,customer_segment',
            [9], [], []),
           ('products',
            'product_id,product_name,category,subcategory,brand,unit_price,cost_price,stock_quantity,supplier',
            [], [8], [6, 7])
),
split AS (
    SELECT *,
           coalesce(bool_or(line_no = 1 AND record_text = header) OVER (PARTITION BY feed, file_name), false)
               AS header_ok,
           regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^",\r\n]*)', 1) AS pieces
    FROM csv_records LEFT JOIN feeds USING (feed)
),
unquoted AS (
    SELECT *, [nullif(if(piece[1] = '"', replace(piece[2:-2], '""', '"'), piece), '') FOR piece IN pieces] AS fields
    FROM split
)
SELECT record_id, feed, file_name, header_ok, fields,
       line_no <> 1 AND coalesce(record_text, '') = '' AS is_blank,
       line_no <> 1 AND NOT is_blank AS is_data,
       is_data AND header_ok
           AND array_to_string(pieces, ',') = record_text
           AND len(fields) = len(string_split(header, ','))
           AND NOT list_contains(
               [regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND cell >= '0001' AND try_cast(cell AS DATE) IS NOT NULL
                FOR cell IN list_select(fields, dates) IF cell IS NOT NULL]
               || [regexp_full_match(cell, '-?\d+') AND try_cast(cell AS INTEGER) IS NOT NULL
                   FOR cell IN list_select(fields, integers) IF cell IS NOT NULL]
               || [regexp_full_match(cell, '-?\d+(\.\d\d?)?') AND try_cast(cell AS DECIMAL(18, 2)) IS NOT NULL
                   FOR cell IN list_select(fields, amounts) IF cell IS NOT NULL],
               false) AS is_good
FROM unquoted
