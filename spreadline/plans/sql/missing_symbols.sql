SELECT payload_id, raw_symbol, collector_id, exchange, fetched_at
FROM {{shared/judged_payloads}}
JOIN venue_symbols USING (collector_id, exchange)
WHERE payload_shape = 'list' AND fault IS NULL
EXCEPT
SELECT payload_id, raw_symbol, collector_id, exchange, fetched_at
FROM {{shared/payload_entries}}
WHERE price IS NOT NULL
