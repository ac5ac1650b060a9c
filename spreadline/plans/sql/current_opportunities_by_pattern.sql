SELECT * EXCLUDE (cache_write_id, cached_at, is_well_formed),
       row_number() OVER (ORDER BY cache_key DESC) AS list_position
FROM {{shared/live_cache}}
WHERE is_well_formed AND profit_pct >= 0.01 AND cache_key LIKE 'arbitrage:B%/USD_:%'
