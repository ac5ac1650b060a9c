WITH quotes AS {{shared/payload_quotes}}, covered AS (
    SELECT collector_id, trading_pair,
           ARRAY(SELECT DISTINCT exchange FROM quotes q
                 WHERE q.collector_id = w.collector_id AND q.trading_pair = w.trading_pair) AS quoting,
           ARRAY(SELECT DISTINCT exchange FROM venue_symbols s
                 WHERE s.collector_id = w.collector_id) AS polled
    FROM (SELECT DISTINCT * FROM watched_pairs) w
)
SELECT collector_id, trading_pair, list_sort(quoting) AS quoting_exchanges,
       list_sort([name FOR name IN polled IF NOT list_contains(quoting, name)]) AS silent_exchanges,
       len(quoting) >= 2 AS publishable
FROM covered
