SELECT 'export_customers' AS export_name,
       'customer_id,customer_name,email,city,state,customer_segment,registration_date' AS header,
       count(*) AS record_count, NULL::DECIMAL(18, 2) AS revenue
FROM raw_customers
UNION ALL
SELECT 'export_products', 'product_id,product_name,category,subcategory,brand,unit_price,cost_price', count(*), NULL
FROM raw_products
UNION ALL
SELECT 'export_stores', 'store_id,store_name,region,city,state,store_size_sqft,manager', count(*), NULL
FROM raw_stores
UNION ALL
SELECT 'export_transactions',
       'transaction_id,transaction_date,year,month,quarter,day_of_week,customer_id,product_id,store_id,quantity,'
       || 'unit_price,gross_amount,discount_percentage,discount_amount,net_amount,tax_amount,total_amount,'
       || 'profit,profit_margin,payment_method',
       count(*), sum(total_amount)::DECIMAL(18, 2)
FROM sales
UNION ALL
SELECT 'monthly_summary',
       'year_month,year,month,quarter,total_transactions,unique_customers,total_revenue,total_profit,'
       || 'avg_transaction_value,profit_margin_pct',
       count(*), sum(total_revenue)::DECIMAL(18, 2)
FROM {monthly_summary}
UNION ALL
SELECT 'subcategory_performance',
       'category,subcategory,total_transactions,total_units_sold,total_revenue,total_profit,avg_profit_margin',
       count(*), sum(total_revenue)::DECIMAL(18, 2)
FROM {subcategory_performance}
UNION ALL
SELECT 'store_performance', 'region,store_id,total_transactions,total_revenue,total_profit,avg_transaction_value',
       count(*), sum(total_revenue)::DECIMAL(18, 2)
FROM {store_performance}
UNION ALL
SELECT 'kpi_summary', 'kpi_name,kpi_value,kpi_type', count(*), NULL
FROM {kpi_summary}
UNION ALL
SELECT 'date_dimension', 'date,year,quarter,month,month_name,day_of_week,week_of_year,quarter_name,day_type',
       count(*), NULL
FROM {date_dimension}
