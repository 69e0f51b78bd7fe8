WITH sold AS (
    SELECT category, product_id, year, coalesce(sum(quantity), 0) AS units, coalesce(sum(net_amount), 0) AS net
    FROM wide
    WHERE year IS NOT NULL
    GROUP BY category, product_id, year
),
paired AS (
    SELECT coalesce(later.category, earlier.category) AS category, coalesce(later.year, earlier.year + 1) AS year,
           earlier.net AS prev_net, later.net AS net,
           CASE WHEN later.product_id IS NOT NULL AND later.units > 0 AND earlier.units > 0
                THEN (later.units * earlier.net / earlier.units)::DECIMAL(30, 8)::DECIMAL(18, 2) END AS at_prev_prices
    FROM sold AS later
    FULL JOIN sold AS earlier
           ON earlier.product_id IS NOT DISTINCT FROM later.product_id AND earlier.year + 1 = later.year
)
SELECT category, year,
       coalesce(sum(prev_net), 0)::DECIMAL(18, 2) AS prev_net_revenue,
       coalesce(sum(at_prev_prices - prev_net), 0)::DECIMAL(18, 2) AS volume_effect,
       coalesce(sum(net - at_prev_prices), 0)::DECIMAL(18, 2) AS price_effect,
       (coalesce(sum(net), 0) - prev_net_revenue - volume_effect - price_effect)::DECIMAL(18, 2) AS assortment_effect,
       coalesce(sum(net), 0)::DECIMAL(18, 2) AS net_revenue
FROM paired
WHERE year > (SELECT min(year) FROM sold) AND year <= (SELECT max(year) FROM sold)
GROUP BY category, year
