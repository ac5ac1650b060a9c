WITH named AS (
    SELECT DISTINCT collector_id, exchange, raw_symbol, {{shared/pair_name}} AS trading_pair
    FROM venue_symbols
    LEFT JOIN venues USING (exchange)
)
SELECT *,
       EXISTS (SELECT 1 FROM watched_pairs w
               WHERE w.collector_id = n.collector_id AND w.trading_pair = n.trading_pair
       ) AS is_watched,
       EXISTS (SELECT 1 FROM named o
               WHERE o.collector_id = n.collector_id AND o.exchange = n.exchange
                 AND o.trading_pair = n.trading_pair AND o.raw_symbol <> n.raw_symbol
       ) AS collides
FROM named n
