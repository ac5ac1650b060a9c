SELECT * EXCLUDE (cache_write_id, cached_at, is_well_formed),
       row_number() OVER (ORDER BY cache_key DESC) AS list_position, count(*) OVER () AS total_count
FROM {{shared/live_cache}}
WHERE is_well_formed AND profit_pct >= 0.5
