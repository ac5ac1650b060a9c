WITH stored AS (SELECT {{shared/cache_key}} AS cache_key, * FROM stored_opportunities)
SELECT cache_key,
       CASE WHEN c.cached_at IS NULL THEN
                CASE WHEN isfinite(s.profit_pct) AND s.profit_pct >= 0.01
                      AND s.ts > {{shared/now}} - INTERVAL 1 HOUR AND s.ts <= {{shared/now}}
                     THEN 'not_cached' END
            WHEN s.ts IS NULL THEN 'not_stored'
            WHEN NOT is_well_formed THEN 'unreadable'
            WHEN (c.buy_exchange, c.sell_exchange, c.buy_price, c.sell_price, c.profit_pct)
                 IS DISTINCT FROM
                 (s.buy_exchange, s.sell_exchange, s.buy_price, s.sell_price, s.profit_pct)
                THEN 'differs' END AS finding
FROM {{shared/live_cache}} c
FULL JOIN stored s USING (cache_key)
WHERE finding IS NOT NULL
