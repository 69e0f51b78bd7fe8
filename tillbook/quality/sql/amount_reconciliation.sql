WITH expected AS (
    SELECT ingest_seq, transaction_id, total_amount,
           (unit_price * quantity)::DECIMAL(18, 2) AS gross,
           (gross * discount_percentage * 0.01)::DECIMAL(18, 2) AS discount,
           gross - discount AS net,
           (net * 0.08)::DECIMAL(18, 2) AS tax,
           list_filter([
               if(gross_amount = gross, NULL, 'gross_amount'),
               if(discount_amount = discount, NULL, 'discount_amount'),
               if(net_amount = net, NULL, 'net_amount'),
               if(tax_amount = tax, NULL, 'tax_amount'),
               if(total_amount = net + tax, NULL, 'total_amount')
           ], lambda found: found IS NOT NULL) AS wrong
    FROM sales
    WHERE unit_price IS NOT NULL AND quantity IS NOT NULL AND discount_percentage IS NOT NULL
)
SELECT ingest_seq, transaction_id, wrong[1] AS first_wrong_column, len(wrong)::INTEGER AS wrong_columns,
       total_amount AS stored_total, (net + tax)::DECIMAL(18, 2) AS expected_total
FROM expected
WHERE len(wrong) > 0
