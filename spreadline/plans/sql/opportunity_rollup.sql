WITH bucketed AS (
    SELECT *, date_trunc('day', ts)::TIMESTAMP AS day_start, date_trunc('hour', ts) AS hour_start
    FROM stored_opportunities
    WHERE isfinite(profit_pct)
)
SELECT CASE WHEN hour_start IS NOT NULL THEN 'hour' WHEN day_start IS NOT NULL THEN 'day'
            WHEN trading_pair IS NOT NULL THEN 'pair' ELSE 'all' END AS grain,
       trading_pair, coalesce(hour_start, day_start) AS period_start,
       count(*) AS opportunity_count, count(*) FILTER (profit_pct >= 0.5) AS strong_count,
       avg(profit_pct) AS avg_profit_pct, max(profit_pct) AS max_profit_pct,
       count(DISTINCT buy_exchange) AS buy_exchange_count
FROM bucketed
GROUP BY ROLLUP (trading_pair, day_start, hour_start)
HAVING count(*) > 0
