WITH writes AS (
    SELECT *, lead(cached_at) OVER (PARTITION BY cache_key ORDER BY cached_at, cache_write_id) AS next_at
    FROM {{shared/decoded_cache_writes}}
)
SELECT request_id,
       count(*) FILTER (
           is_well_formed AND profit_pct >= coalesce(min_profit, 0.5)
           AND coalesce(r.trading_pair, '') IN ('', w.trading_pair)
           AND coalesce(next_at > requested_at, true)) AS match_count
FROM api_requests r
LEFT JOIN writes w ON cached_at <= requested_at AND cached_at > requested_at - INTERVAL 1 HOUR
WHERE endpoint = 'current'
GROUP BY request_id
