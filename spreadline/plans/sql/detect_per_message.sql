SELECT message_id, ts, trading_pair,
       first(exchange ORDER BY price, exchange) AS buy_exchange,
       first(exchange ORDER BY price DESC, exchange) AS sell_exchange,
       min(price) AS buy_price, max(price) AS sell_price,
       (max(price) - min(price)) / min(price) * 100 AS profit_pct, 0::DOUBLE AS volume_limit
FROM {{shared/usable_prices}}
GROUP BY message_id, ts, trading_pair
HAVING profit_pct > 0.01
