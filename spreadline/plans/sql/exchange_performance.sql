WITH reported AS (
    SELECT 0 AS report, *
    FROM stored_opportunities
    WHERE ts > {{shared/now}} - INTERVAL 24 HOUR AND ts <= {{shared/now}}
)
SELECT * EXCLUDE (report) FROM {{shared/exchange_report}}
