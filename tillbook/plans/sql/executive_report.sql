WITH lines AS (
    SELECT 'overall_performance' AS section, NULL::VARCHAR AS label, total_revenue AS amount, 0 AS place
    FROM {overall_performance}
    UNION ALL SELECT 'yoy_revenue', year_month, current_revenue, -replace(year_month, '-', '')::INTEGER
    FROM {yoy_revenue}
    UNION ALL SELECT 'product_ranking', product_id, total_revenue, 0 FROM {product_ranking}
    UNION ALL SELECT 'category_performance', category, revenue, 0 FROM {category_performance}
    UNION ALL SELECT 'rfm_segments', segment, total_segment_value, 0 FROM {rfm_segments}
    UNION ALL SELECT 'regional_performance', region, total_revenue, 0 FROM {regional_performance}
    UNION ALL SELECT 'seasonality', month_name, avg_monthly_revenue, coalesce(month, 0) FROM {seasonality}
)
SELECT section,
       row_number() OVER (PARTITION BY section ORDER BY place, amount DESC NULLS LAST, label NULLS FIRST)::INTEGER
           AS position,
       label, amount
FROM lines
