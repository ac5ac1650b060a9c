WITH reported AS (
    SELECT request_id AS report, buy_exchange, sell_exchange, profit_pct
    FROM api_requests
    JOIN stored_opportunities ON ts <= requested_at
        AND epoch_us(ts) > epoch_us(requested_at) - coalesce(period_hours, 24) * 3600000000
    WHERE endpoint = 'performance'
)
SELECT * RENAME (report AS request_id) FROM {{shared/exchange_report}}
