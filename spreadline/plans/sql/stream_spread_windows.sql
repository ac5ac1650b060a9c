WITH spreads AS (
    SELECT message_id, ts, trading_pair, (max(price) - min(price)) / min(price) * 100 AS spread
    FROM {{shared/timely_prices}}
    GROUP BY ALL
    HAVING count(*) >= 2
), windowed AS (
    SELECT *, date_trunc('minute', ts) - to_minutes(unnest(range(5))) AS window_start FROM spreads
)
SELECT window_start, trading_pair, count(*) AS message_count,
       count(*) FILTER (spread > 0.01) AS opportunity_count,
       avg(spread) AS avg_spread_pct, max(spread) AS max_spread_pct
FROM windowed
GROUP BY ALL
