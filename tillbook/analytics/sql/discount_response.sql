SELECT category, count(*) AS observations,
       if(count(DISTINCT discount_percentage) > 1, regr_intercept(quantity, discount_percentage), NULL)
           AS base_quantity,
       if(count(DISTINCT discount_percentage) > 1, regr_slope(quantity, discount_percentage), NULL)
           AS units_per_point,
       if(count(DISTINCT discount_percentage) > 1 AND count(DISTINCT quantity) > 1,
          regr_r2(quantity, discount_percentage), NULL) AS r_squared
FROM wide
WHERE quantity > 0 AND discount_percentage BETWEEN 0 AND 99
GROUP BY category
