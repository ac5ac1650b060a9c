WITH known AS (
    SELECT tick_id, collector_id, tick_at AS ts, trading_pair, exchange,
           arg_max(price, (observed_at, payload_id)) AS price
    FROM poll_ticks
    JOIN (SELECT DISTINCT * FROM watched_pairs) USING (collector_id)
    JOIN {{shared/payload_quotes}} USING (collector_id, trading_pair)
    WHERE observed_at <= tick_at
    GROUP BY ALL
)
SELECT tick_id, collector_id, ts, trading_pair,
       list(exchange ORDER BY exchange) AS exchanges, list(price ORDER BY exchange) AS prices,
       max(price) - min(price) AS max_diff,
       (max(price) - min(price)) / min(price) * 100 AS max_diff_pct
FROM known
GROUP BY ALL
HAVING count(*) >= 2
