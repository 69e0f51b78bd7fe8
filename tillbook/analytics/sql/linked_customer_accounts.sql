WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email' AS kind,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS contact
    FROM raw_customers
    UNION ALL
    SELECT customer_id, 'phone', regexp_replace(phone, '[^0-9]', '', 'g') FROM raw_customers
),
spokes AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY kind, contact) AS hub FROM contacts WHERE contact <> ''
),
links AS (SELECT customer_id AS one, hub AS other FROM spokes UNION SELECT hub, customer_id FROM spokes),
reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM raw_customers
    UNION
    SELECT other, origin FROM reached JOIN links ON one = customer_id WHERE origin < other
),
accounts AS (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY customer_id)
SELECT customer_id, group_id,
       count(*) OVER (PARTITION BY group_id) AS group_size,
       (sum(lifetime_value) OVER (PARTITION BY group_id))::DECIMAL(18, 2) AS group_lifetime_value
FROM accounts JOIN {enrich_customers} USING (customer_id)
