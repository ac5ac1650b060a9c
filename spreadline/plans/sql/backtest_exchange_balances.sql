WITH fees AS (
    SELECT exchange, fee_pct FROM venues WHERE fee_pct >= 0 AND fee_pct < 100
), trades AS (
    SELECT o.*, split_part(trading_pair, '/', 1) AS base, 1000 / buy_price AS quantity,
           b.fee_pct AS buy_fee, s.fee_pct AS sell_fee
    FROM stored_opportunities o
    JOIN fees b ON b.exchange = buy_exchange
    JOIN fees s ON s.exchange = sell_exchange
    WHERE isfinite(profit_pct) AND profit_pct >= 0.5
      AND isfinite(buy_price) AND buy_price > 0 AND isfinite(sell_price) AND sell_price > 0
      AND regexp_full_match(trading_pair, '[^/]+/USDT') AND trading_pair <> 'USDT/USDT'
), movements(ts, exchange, asset, received, paid) AS (
    SELECT ts, buy_exchange, base, quantity, 0 FROM trades
    UNION ALL SELECT ts, buy_exchange, 'USDT', 0, 1000 * (1 + buy_fee / 100) FROM trades
    UNION ALL SELECT ts, sell_exchange, base, 0, quantity FROM trades
    UNION ALL
    SELECT ts, sell_exchange, 'USDT', quantity * sell_price * (1 - sell_fee / 100), 0 FROM trades
)
SELECT exchange, asset, count(*) AS movement_count, sum(received) AS total_received,
       sum(paid) AS total_paid, greatest(max(shortfall), 0) AS funding_needed
FROM (
    SELECT *, sum(paid - received) OVER (PARTITION BY exchange, asset ORDER BY ts) AS shortfall
    FROM movements
)
GROUP BY ALL
