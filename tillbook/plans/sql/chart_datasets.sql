WITH lines AS (
    SELECT 'revenue_trend' AS chart, month AS label, revenue AS amount,
           coalesce(replace(month, '-', '')::INTEGER, 0) AS place
    FROM {revenue_trend}
    UNION ALL SELECT 'top_categories', category, revenue, 0 FROM {top_categories}
    UNION ALL SELECT 'regional_distribution', region, revenue, 0 FROM {regional_distribution}
    UNION ALL SELECT 'rfm_segment_counts', segment, customer_count, 0 FROM {rfm_segment_counts}
    UNION ALL SELECT 'revenue_heatmap', month::VARCHAR, revenue_2024, month FROM {revenue_heatmap}
    UNION ALL SELECT 'top_products', product_short, revenue, revenue_rank FROM {top_products}
    UNION ALL SELECT 'day_of_week_sales', day_of_week, count(*), isodow(min(sale_date)) FROM sales GROUP BY day_of_week
    UNION ALL SELECT 'payment_mix', payment_method, revenue, 0 FROM {payment_mix}
)
SELECT chart,
       row_number() OVER (PARTITION BY chart ORDER BY place NULLS LAST, amount DESC NULLS LAST, label NULLS FIRST)
           ::INTEGER AS position,
       label, amount::DECIMAL(18, 2) AS amount
FROM lines
