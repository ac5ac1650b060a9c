WITH candidates AS (
    SELECT date_trunc('hour', ts) + to_hours(unnest(range(25))) AS report, *
    FROM stored_opportunities
), reported AS (
    SELECT * FROM candidates WHERE ts > report - INTERVAL 24 HOUR AND ts <= report
)
SELECT * RENAME (report AS as_of) FROM {{shared/exchange_report}}
