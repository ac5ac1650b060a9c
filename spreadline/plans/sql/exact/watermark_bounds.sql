-- Each pool's profit from only the messages that a one-minute watermark cannot drop, and from all.
WITH arrivals AS (
    SELECT message_id,
           coalesce(max(ts) OVER earlier < ts + INTERVAL 60 SECOND, true) AS is_safe
    FROM {{shared/judged_messages}}
    WHERE fault IS NULL
    WINDOW earlier AS (
        ORDER BY arrived_at, message_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), marked AS (
    SELECT *, CASE WHEN is_safe THEN price END AS safe_price
    FROM {{shared/usable_prices}} JOIN arrivals USING (message_id)
)
SELECT ts, trading_pair,
       coalesce((max(safe_price) - min(safe_price)) / min(safe_price) * 100, 0) AS safe_pct,
       (max(price) - min(price)) / min(price) * 100 AS full_pct
FROM marked
GROUP BY ts, trading_pair
