-- The profitable stored rows of the last hour whose key had no cache write in that hour.
SELECT {{shared/cache_key}} AS lost_key, {{shared/time_text}} AS payload_time,
       {{shared/now}} + INTERVAL 1 HOUR AS expires_at, *
FROM stored_opportunities
WHERE isfinite(profit_pct) AND profit_pct >= 0.01
  AND ts > {{shared/now}} - INTERVAL 1 HOUR AND ts <= {{shared/now}}
  AND lost_key NOT IN (
      SELECT cache_key FROM cache_writes
      WHERE cached_at > {{shared/now}} - INTERVAL 1 HOUR AND cached_at <= {{shared/now}})
