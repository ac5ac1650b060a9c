WITH observations AS (
    SELECT trading_pair, exchange, ts, arg_max(price, message_id) AS price
    FROM {{shared/usable_prices}}
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY trading_pair, exchange ORDER BY ts)
            - row_number() OVER (PARTITION BY trading_pair, exchange, price ORDER BY ts) AS run
    FROM observations
)
SELECT trading_pair, exchange, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) AS observation_count, price
FROM numbered
GROUP BY trading_pair, exchange, price, run
HAVING count(*) >= 10
