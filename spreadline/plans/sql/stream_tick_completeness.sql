SELECT t.*, count(payload_id) AS payload_count, count(fault) AS failed_count,
       count(DISTINCT exchange) FILTER (fault IS NULL) AS answering_exchanges
FROM poll_ticks t
LEFT JOIN {{shared/judged_payloads}} p ON p.collector_id = t.collector_id
    AND fetched_at > tick_at - INTERVAL 1 SECOND AND fetched_at <= tick_at
GROUP BY ALL
