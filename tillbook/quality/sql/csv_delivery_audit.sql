SELECT feed, file_name, header_ok,
       count(*) FILTER (is_blank) AS blank_records,
       count(*) FILTER (is_data) AS data_records,
       count(*) FILTER (is_good) AS good_records,
       data_records - good_records AS rejected_records
FROM {checked_csv_records}
GROUP BY feed, file_name, header_ok
