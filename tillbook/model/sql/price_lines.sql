WITH priced AS (
    SELECT line.*, item.unit_price,
           (item.unit_price * quantity)::DECIMAL(18, 2) AS gross_amount,
           (gross_amount * discount_percentage * 0.01)::DECIMAL(18, 2) AS discount_amount,
           (gross_amount - discount_amount)::DECIMAL(18, 2) AS net_amount,
           (net_amount * 0.08)::DECIMAL(18, 2) AS tax_amount
    FROM unpriced_lines AS line LEFT JOIN raw_products AS item USING (product_id)
)
SELECT line_id, product_id, quantity, unit_price, gross_amount, discount_percentage, discount_amount,
       net_amount, tax_amount, (net_amount + tax_amount)::DECIMAL(18, 2) AS total_amount
FROM priced
