WITH writes AS (
    SELECT *, ts IS NOT NULL AND trading_pair IS NOT NULL AS has_key, count(*) AS copies
    FROM opportunity_writes
    GROUP BY ALL
)
SELECT batch_id, count(*) AS row_count, sum(copies - 1)::BIGINT AS replayed_count,
       count(*) FILTER (NOT has_key) AS rejected_count,
       count(DISTINCT (trading_pair, ts)) FILTER (has_key) AS key_count,
       count(*) FILTER (has_key AND isfinite(profit_pct) AND profit_pct >= 0.01) AS profitable_count,
       min(ts) FILTER (has_key) AS oldest_ts, max(ts) FILTER (has_key) AS newest_ts
FROM writes
GROUP BY batch_id
