-- The stored opportunities with both exchanges and a finite profit.
SELECT *
FROM stored_opportunities
WHERE buy_exchange IS NOT NULL AND sell_exchange IS NOT NULL AND isfinite(profit_pct)
