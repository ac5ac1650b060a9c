WITH prices AS (
    SELECT * FROM {{shared/timely_prices}} WHERE arrived_at >= TIMESTAMP '2025-03-11 00:00:00'
), found AS (
    SELECT * FROM {{shared/pools}} WHERE profit_pct > 0.01
)
SELECT * FROM found
UNION ALL
SELECT * FROM stored_opportunities ANTI JOIN found USING (trading_pair, ts)
