SELECT nullif(COLUMNS(['store_id', 'store_name', 'region', 'city', 'state']), ''), store_size_sqft,
       nullif(manager, '') AS manager
FROM raw_stores
