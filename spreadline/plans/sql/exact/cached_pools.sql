-- The profitable pools of timely messages, with the key and expiry of their cache records.
WITH prices AS {{shared/timely_prices}},
fed AS (SELECT ts, trading_pair, max(arrived_at) AS fed_at FROM prices GROUP BY ALL)
SELECT {{shared/cache_key}} AS cache_key, {{shared/time_text}} AS payload_time,
       fed_at + INTERVAL 1 HOUR AS expires_at, pools.*
FROM {{shared/pools}} pools JOIN fed USING (ts, trading_pair)
WHERE profit_pct > 0.01
