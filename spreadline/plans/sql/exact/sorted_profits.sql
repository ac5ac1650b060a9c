-- All finite profits of each pair in ascending order, from which any quantile can be read.
SELECT trading_pair, list(profit_pct ORDER BY profit_pct) AS profits
FROM stored_opportunities
WHERE isfinite(profit_pct)
GROUP BY trading_pair
