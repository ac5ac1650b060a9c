WITH prices AS (
    SELECT ts, trading_pair, unnest(exchanges) AS exchange, unnest(s.prices) AS price
    FROM {{publish_price_snapshots}} s
), reported AS (
    SELECT 0 AS report, * FROM {{shared/pools}} WHERE profit_pct > 0.01
)
SELECT * EXCLUDE (report) FROM {{shared/exchange_report}}
