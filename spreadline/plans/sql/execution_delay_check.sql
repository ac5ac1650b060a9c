WITH prices AS {{shared/usable_prices}}, fills AS (
    SELECT o.ts, o.trading_pair, buy_exchange, sell_exchange, profit_pct,
           first(price ORDER BY p.ts, price DESC) FILTER (exchange = buy_exchange) AS buy_fill,
           first(price ORDER BY p.ts, price) FILTER (exchange = sell_exchange) AS sell_fill
    FROM {{shared/pools}} o
    LEFT JOIN prices p ON p.trading_pair = o.trading_pair
        AND p.ts BETWEEN o.ts + INTERVAL 2 SECOND AND o.ts + INTERVAL 10 SECOND
    WHERE profit_pct > 0.01
    GROUP BY ALL
)
SELECT *, (sell_fill - buy_fill) / buy_fill * 100 AS delayed_profit_pct FROM fills
