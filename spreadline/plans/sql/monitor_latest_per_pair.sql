WITH stored AS (
    SELECT *
    FROM stored_opportunities
    WHERE ts <= {{shared/now}} AND isfinite(profit_pct)
    QUALIFY ts = max(ts) OVER (PARTITION BY trading_pair)
), cached AS (
    SELECT * EXCLUDE (cache_write_id, cache_key, cached_at, is_well_formed)
    FROM {{shared/live_cache}}
    WHERE is_well_formed
    QUALIFY cache_key = max(cache_key) OVER (PARTITION BY trading_pair)
)
SELECT *, 'cache' AS origin FROM cached SEMI JOIN stored USING (trading_pair)
UNION ALL
SELECT *, 'store' FROM stored ANTI JOIN cached USING (trading_pair)
