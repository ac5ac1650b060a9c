WITH standing AS (
    SELECT *, least(lead(observed_at) OVER feed, observed_at + INTERVAL 60 SECOND) AS ends_at
    FROM {{shared/usable_quotes}}
    WINDOW feed AS (PARTITION BY trading_pair, exchange ORDER BY observed_at, seq)
), by_hour AS (
    SELECT *, date_trunc('hour', observed_at) + to_hours(unnest([0, 1])) AS hour_start FROM standing
), weighted AS (
    SELECT *, epoch_us(least(ends_at, hour_start + INTERVAL 1 HOUR))
            - epoch_us(greatest(observed_at, hour_start)) AS micros
    FROM by_hour
)
SELECT hour_start, trading_pair, exchange, sum(micros) / 1e6 AS covered_seconds,
       sum(price * micros) / sum(micros) AS weighted_price
FROM weighted
WHERE micros > 0
GROUP BY ALL
