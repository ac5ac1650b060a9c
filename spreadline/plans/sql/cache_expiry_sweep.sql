SELECT cache_key, count(*) AS write_count, max(w.cached_at) AS cached_at,
       max(w.cached_at) + INTERVAL 1 HOUR AS expires_at, expires_at > {{shared/now}} AS is_live,
       CASE WHEN is_live THEN arg_max(w.payload, (w.cached_at, cache_write_id)) END AS payload
FROM cache_writes w
WHERE w.cached_at <= {{shared/now}}
GROUP BY cache_key
