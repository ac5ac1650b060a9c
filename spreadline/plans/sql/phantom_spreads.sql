WITH closes AS {{shared/minute_closes}}, questions AS (
    SELECT *
    FROM (SELECT DISTINCT trading_pair, minute_start FROM closes)
    JOIN (SELECT DISTINCT trading_pair, exchange FROM closes) USING (trading_pair)
), known AS (
    SELECT questions.*, price, observed_at,
           CASE WHEN observed_at >= questions.minute_start THEN price END AS fresh
    FROM questions
    ASOF JOIN closes USING (trading_pair, exchange, minute_start)
)
SELECT minute_start, trading_pair, (max(price) - min(price)) / min(price) * 100 AS carried_pct,
       (max(fresh) - min(fresh)) / min(fresh) * 100 AS fresh_pct,
       list(exchange ORDER BY exchange) FILTER (fresh IS NULL) AS stale_exchanges,
       min(observed_at) AS oldest_observed_at
FROM known
GROUP BY minute_start, trading_pair
HAVING carried_pct >= 0.5 AND fresh_pct < 0.5
