WITH marked AS (
    SELECT *, ts > lag(ts) OVER route + INTERVAL 10 SECOND AS follows_gap
    FROM {{shared/routed_history}}
    WINDOW route AS (PARTITION BY trading_pair, buy_exchange, sell_exchange ORDER BY ts)
), numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (
        PARTITION BY trading_pair, buy_exchange, sell_exchange ORDER BY ts) AS episode
    FROM marked
)
SELECT trading_pair, buy_exchange, sell_exchange, min(ts) AS started_at, max(ts) AS ended_at,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_seconds, count(*) AS row_count,
       avg(profit_pct) AS avg_profit_pct, max(profit_pct) AS peak_profit_pct,
       first(ts ORDER BY profit_pct DESC, ts) AS peak_at
FROM numbered
GROUP BY trading_pair, buy_exchange, sell_exchange, episode
