WITH prices AS (
    SELECT ts, trading_pair, unnest(exchanges) AS exchange, unnest(s.prices) AS price
    FROM {{publish_price_snapshots}} s
    WHERE ts <= {{shared/now}}
), stored AS (
    SELECT *, ts > {{shared/now}} - INTERVAL 1 HOUR AS is_live
    FROM {{shared/pools}}
    WHERE profit_pct > 0.01
)
SELECT trading_pair, ts, buy_exchange, sell_exchange, profit_pct,
       CASE WHEN is_live THEN 'cache' ELSE 'store' END AS origin,
       count(*) OVER of_pair AS stored_count,
       count(*) FILTER (is_live AND profit_pct >= 0.5) OVER of_pair AS current_count
FROM stored
WINDOW of_pair AS (PARTITION BY trading_pair)
QUALIFY ts = max(ts) OVER of_pair
