SELECT collector_id, count(*) AS tick_count, min(tick_at) AS first_tick_at,
       max(tick_at) AS last_tick_at, median(gap) AS median_gap_seconds, max(gap) AS max_gap_seconds,
       count(*) FILTER (gap >= 5) AS backoff_count
FROM (
    SELECT *, (epoch_us(tick_at) - epoch_us(lag(tick_at) OVER in_order)) / 1e6 AS gap
    FROM poll_ticks
    WINDOW in_order AS (PARTITION BY collector_id ORDER BY tick_at)
)
GROUP BY collector_id
