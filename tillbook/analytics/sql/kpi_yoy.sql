WITH cards AS (
    SELECT year,
           unnest(['Total Revenue', 'Total Profit', 'Transactions', 'Avg Order Value', 'Customers',
                   'Profit Margin']) AS kpi_name,
           unnest([sum(total_amount), sum(profit), count(*),
                   avg(total_amount)::DECIMAL(30, 8)::DECIMAL(18, 2),
                   count(DISTINCT customer_id),
                   (100 * sum(profit) / nullif(sum(total_amount), 0))::DECIMAL(30, 8)::DECIMAL(18, 2)
           ])::DECIMAL(18, 2) AS kpi_value
    FROM wide
    WHERE year IS NOT NULL
    GROUP BY year
)
SELECT cards.*, earlier.kpi_value AS prev_value,
       (100 * (cards.kpi_value - prev_value) / nullif(prev_value, 0))::DECIMAL(30, 8)::DECIMAL(18, 2) AS change_pct
FROM cards LEFT JOIN cards AS earlier ON earlier.kpi_name = cards.kpi_name AND earlier.year = cards.year - 1
