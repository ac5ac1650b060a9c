WITH RECURSIVE closes AS (
    SELECT date_trunc('hour', observed_at) AS hour_start, base, quote, exchange,
           1 - fee_pct / 100 AS kept, arg_max(price, (observed_at, seq)) AS price
    FROM {{shared/asset_quotes}}
    JOIN venues USING (exchange)
    WHERE fee_pct >= 0 AND fee_pct < 100
    GROUP BY ALL
), trades AS (
    SELECT hour_start, base AS source, quote AS target, price * kept AS rate FROM closes
    UNION ALL
    SELECT hour_start, quote, base, 1 / price * kept FROM closes
), reached AS (
    SELECT hour_start, target AS asset, 1 AS trade_count, rate AS amount
    FROM trades
    WHERE source = 'USDT'
    UNION ALL
    SELECT reached.hour_start, target, trade_count + 1, max(amount * rate)
    FROM reached
    JOIN trades ON trades.hour_start = reached.hour_start AND source = asset
    WHERE trade_count < 4
    GROUP BY ALL
)
SELECT hour_start, asset, max(amount) AS best_amount FROM reached GROUP BY ALL
