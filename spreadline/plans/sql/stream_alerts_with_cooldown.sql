WITH RECURSIVE strong AS (
    SELECT *, row_number() OVER (PARTITION BY trading_pair ORDER BY ts) AS place
    FROM stored_opportunities
    WHERE isfinite(profit_pct) AND profit_pct >= 0.5
), alerts AS (
    SELECT trading_pair, ts, place, 0::BIGINT AS suppressed_before FROM strong WHERE place = 1
    UNION ALL
    SELECT trading_pair, min(later.ts), min(later.place), min(later.place - alerts.place - 1)
    FROM alerts JOIN strong later USING (trading_pair)
    WHERE later.ts >= alerts.ts + INTERVAL 30 SECOND
    GROUP BY trading_pair
)
SELECT ts, trading_pair, buy_exchange, sell_exchange, profit_pct, suppressed_before
FROM alerts JOIN strong USING (trading_pair, ts)
