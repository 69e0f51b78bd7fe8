WITH counted AS (SELECT * FROM wide WHERE has_store AND sale_date IS NOT NULL),
examined AS (
    SELECT store_id, sale_date, coalesce(sold, 0) AS transactions, chain_day * store_month AS due, chain_month
    FROM (SELECT store_id, year_month, count(*) AS store_month FROM counted GROUP BY ALL)
    JOIN (SELECT year_month, count(*) AS chain_month FROM counted GROUP BY ALL) USING (year_month)
    JOIN (SELECT year_month, sale_date, count(*) AS chain_day FROM counted GROUP BY ALL) USING (year_month)
    LEFT JOIN (SELECT store_id, sale_date, count(*) AS sold FROM counted GROUP BY ALL) USING (store_id, sale_date)
)
SELECT store_id, sale_date AS date, transactions, due / chain_month AS expected,
       CASE WHEN transactions * chain_month >= greatest(2 * due, due + 5 * chain_month) THEN 'spike'
            WHEN greatest(2 * transactions, transactions + 5) * chain_month <= due THEN 'drop' END AS kind
FROM examined
WHERE kind IS NOT NULL
