SELECT ts, trading_pair, profit_pct, count(*) OVER baseline AS prior_count,
       avg(profit_pct) OVER baseline AS prior_avg_pct, max(profit_pct) OVER baseline AS prior_max_pct,
       prior_count >= 10 AND profit_pct > 0.5 AND profit_pct > prior_max_pct AS is_spike
FROM stored_opportunities
WHERE isfinite(profit_pct)
WINDOW baseline AS (PARTITION BY trading_pair ORDER BY ts
                    RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
