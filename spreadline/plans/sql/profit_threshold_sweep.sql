WITH prices AS {{shared/usable_prices}}, pools AS {{shared/pools}}
SELECT threshold_pct, count(profit_pct) AS opportunity_count,
       count(DISTINCT trading_pair) AS pair_count,
       count(profit_pct) / nullif((SELECT count(*) FROM pools), 0) AS kept_share,
       avg(profit_pct) AS avg_profit_pct
FROM unnest([0, 0.01, 0.05, 0.1, 0.25, 0.5, 1, 2]::DOUBLE[]) AS levels(threshold_pct)
LEFT JOIN pools ON profit_pct > threshold_pct
GROUP BY threshold_pct
