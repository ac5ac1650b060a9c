WITH candidates AS (
    SELECT time_bucket(INTERVAL 30 SECOND, observed_at) + to_seconds(unnest([0, 30, 60])) AS ts, *
    FROM {{shared/usable_quotes}}
), known AS (
    SELECT ts, trading_pair, exchange, arg_max(price, (observed_at, seq)) AS price
    FROM candidates
    WHERE observed_at BETWEEN ts - INTERVAL 60 SECOND AND ts
    GROUP BY ALL
)
SELECT ts, trading_pair,
       list(exchange ORDER BY exchange) AS exchanges, list(price ORDER BY exchange) AS prices,
       max(price) - min(price) AS max_diff,
       (max(price) - min(price)) / min(price) * 100 AS max_diff_pct
FROM known
GROUP BY ALL
HAVING count(*) >= 2
