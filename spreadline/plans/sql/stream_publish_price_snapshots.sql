SELECT {{shared/time_text}} AS time_text, * EXCLUDE (tick_id, collector_id, ts)
FROM {{publish_price_snapshots}}
