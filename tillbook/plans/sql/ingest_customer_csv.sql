SELECT record_id, fields[1] AS customer_id, fields[2] AS customer_name, fields[3] AS email, fields[4] AS phone,
       fields[5] AS address, fields[6] AS city, fields[7] AS state, fields[8] AS zip_code,
       try_cast(fields[9] AS DATE) AS registration_date, fields[10] AS customer_segment
FROM {checked_csv_records}
WHERE feed = 'customers' AND is_good
