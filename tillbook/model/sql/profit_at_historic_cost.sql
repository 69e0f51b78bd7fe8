SELECT ingest_seq, transaction_id, entry.price_id, entry.cost_price AS historic_cost,
       (net_amount - quantity * entry.cost_price)::DECIMAL(18, 2) AS historic_profit,
       profit AS current_profit,
       (historic_profit - profit)::DECIMAL(18, 2) AS profit_change
FROM wide
LEFT JOIN product_prices AS entry ON entry.product_id = wide.product_id AND entry.valid_from <= sale_date
QUALIFY row_number() OVER (PARTITION BY ingest_seq ORDER BY entry.valid_from DESC, entry.price_id DESC) = 1
