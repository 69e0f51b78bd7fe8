SELECT nullif(COLUMNS(* EXCLUDE (registered)), ''), registered AS registration_date
FROM (SELECT customer_id, customer_name, email, city, state, customer_segment, registered FROM customers)
