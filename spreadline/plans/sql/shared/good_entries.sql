-- The entries with a symbol and a price; in a list, only those that the collector asked for.
SELECT *, fetched_at AS observed_at
FROM {{shared/payload_entries}} e
WHERE raw_symbol IS NOT NULL AND price IS NOT NULL
  AND (payload_shape <> 'list' OR EXISTS (
      SELECT 1 FROM venue_symbols s
      WHERE (s.collector_id, s.exchange, s.raw_symbol) = (e.collector_id, e.exchange, e.raw_symbol)))
