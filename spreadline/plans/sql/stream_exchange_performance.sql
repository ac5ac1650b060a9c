WITH reported AS (SELECT 0 AS report, * FROM {{shared/winning_writes}})
SELECT * EXCLUDE (report) FROM {{shared/exchange_report}}
