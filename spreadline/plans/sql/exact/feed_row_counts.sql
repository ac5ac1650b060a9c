-- The rows of every feed, copies and bad prices included.
SELECT trading_pair, exchange, count(*) AS row_count
FROM venue_quotes
WHERE trading_pair IS NOT NULL AND exchange IS NOT NULL
GROUP BY ALL
