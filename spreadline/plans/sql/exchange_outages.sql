WITH numbered AS (
    SELECT *, count(*) FILTER (fault IS NULL) OVER in_order AS successes,
           lead(fetched_at) OVER in_order AS next_at
    FROM {{shared/judged_payloads}}
    WINDOW in_order AS (PARTITION BY collector_id, exchange ORDER BY fetched_at, payload_id)
)
SELECT first(payload_id ORDER BY fetched_at, payload_id) AS first_payload_id, collector_id, exchange,
       min(fetched_at) AS started_at, max(fetched_at) AS last_failed_at, count(*) AS failure_count,
       last(next_at ORDER BY fetched_at, payload_id) AS recovered_at
FROM numbered
WHERE fault IS NOT NULL
GROUP BY collector_id, exchange, successes
HAVING count(*) >= 3
