WITH sightings AS (
    SELECT trading_pair, exchange, observed_at AS last_seen_at, arg_max(price, seq) AS last_price
    FROM {{shared/usable_quotes}}
    GROUP BY ALL
)
SELECT trading_pair, exchange, last_seen_at,
       lead(last_seen_at) OVER (PARTITION BY trading_pair, exchange ORDER BY last_seen_at) AS resumed_at,
       last_price
FROM sightings
QUALIFY coalesce(resumed_at, max(last_seen_at) OVER ()) > last_seen_at + INTERVAL 120 SECOND
