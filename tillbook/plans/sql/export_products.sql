SELECT nullif(COLUMNS(['product_id', 'product_name', 'category', 'subcategory', 'brand']), ''), unit_price, cost_price
FROM raw_products
