-- Each key's last write up to now, if it is under an hour old.
SELECT *
FROM {{shared/decoded_cache_writes}}
WHERE cached_at <= {{shared/now}}
QUALIFY row_number() OVER (PARTITION BY cache_key ORDER BY cached_at DESC, cache_write_id DESC) = 1
    AND cached_at > {{shared/now}} - INTERVAL 1 HOUR
