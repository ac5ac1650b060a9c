SELECT message_id, trading_pair, ts, newest_seen,
       (epoch_us(newest_seen) - epoch_us(ts)) / 1e6 AS behind_seconds,
       (epoch_us(arrived_at) - epoch_us(ts)) / 1e6 AS delay_seconds
FROM (
    SELECT *, max(ts) OVER (ORDER BY arrived_at, message_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen
    FROM {{shared/judged_messages}}
    WHERE fault IS NULL
)
WHERE ts < newest_seen - INTERVAL 60 SECOND
