WITH writes AS (
    SELECT 'cache' AS store, cached_at AS written_at FROM cache_writes
    UNION ALL
    SELECT 'history', ts FROM stored_opportunities
)
SELECT stores.store,
       count(*) FILTER (written_at > {{shared/now}} - INTERVAL 1 HOUR) AS rows_last_hour,
       max(written_at) AS newest_at,
       (epoch_us({{shared/now}}) - epoch_us(newest_at)) / 1e6 AS age_seconds,
       coalesce(age_seconds < 60, false) AS is_healthy,
       CASE WHEN newest_at IS NULL THEN 'empty' WHEN NOT is_healthy THEN 'stale' END AS problem
FROM unnest(['cache', 'history']) AS stores(store)
LEFT JOIN writes ON writes.store = stores.store AND written_at <= {{shared/now}}
GROUP BY stores.store
