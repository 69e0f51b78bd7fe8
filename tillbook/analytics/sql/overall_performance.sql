SELECT sum(ids)::BIGINT AS total_txn,
       sum(buyers)::BIGINT AS total_customers,
       sum(takings)::DECIMAL(18, 2) AS total_revenue,
       sum(earnings)::DECIMAL(18, 2) AS total_profit,
       avg(typical)::DECIMAL(30, 8)::DECIMAL(18, 2) AS avg_txn_value,
       avg(margin)::DECIMAL(30, 8)::DECIMAL(18, 2) AS avg_margin
FROM (
    SELECT count(DISTINCT transaction_id) AS ids, count(DISTINCT customer_id) AS buyers,
           sum(total_amount) AS takings, sum(profit) AS earnings,
           avg(total_amount)::DECIMAL(30, 8)::DECIMAL(18, 2) AS typical,
           (100 * earnings / nullif(takings, 0))::DECIMAL(30, 8)::DECIMAL(18, 2) AS margin
    FROM wide
    GROUP BY month
)
