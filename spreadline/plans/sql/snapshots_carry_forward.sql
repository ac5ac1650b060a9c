WITH known AS (
    SELECT ts, trading_pair, exchange, max(observed_at) AS quoted_at,
           arg_max(price, (observed_at, seq)) AS price
    FROM generate_series(TIMESTAMP '2025-03-10 01:00:00', TIMESTAMP '2025-03-13 00:00:00',
                         INTERVAL 1 HOUR) AS ticks(ts)
    JOIN {{shared/usable_quotes}} ON observed_at <= ts
    GROUP BY ALL
)
SELECT ts, trading_pair,
       list(exchange ORDER BY exchange) AS exchanges, list(price ORDER BY exchange) AS prices,
       max(price) - min(price) AS max_diff,
       (max(price) - min(price)) / min(price) * 100 AS max_diff_pct,
       min(quoted_at) AS oldest_observed_at
FROM known
GROUP BY ALL
HAVING count(*) >= 2
