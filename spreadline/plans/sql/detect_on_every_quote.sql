WITH quotes AS (
    SELECT *, row_number() OVER (PARTITION BY trading_pair ORDER BY observed_at, seq) AS place
    FROM {{shared/usable_quotes}}
), questions AS (
    SELECT seq, observed_at AS ts, trading_pair, place, feeds.exchange
    FROM quotes
    JOIN (SELECT DISTINCT trading_pair, exchange FROM quotes) feeds USING (trading_pair)
)
SELECT questions.seq, ts, trading_pair,
       first(exchange ORDER BY price, exchange) AS buy_exchange,
       first(exchange ORDER BY price DESC, exchange) AS sell_exchange,
       min(price) AS buy_price, max(price) AS sell_price,
       (max(price) - min(price)) / min(price) * 100 AS profit_pct, 0::DOUBLE AS volume_limit
FROM questions
ASOF JOIN quotes USING (trading_pair, exchange, place)
GROUP BY questions.seq, ts, trading_pair
HAVING profit_pct > 0.01
