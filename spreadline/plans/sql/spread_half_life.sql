WITH spreads AS (SELECT * FROM {{shared/minute_spreads}} WHERE spread_pct <= 5)
SELECT x.trading_pair, count(*) AS sample_count, regr_slope(y.spread_pct, x.spread_pct) AS slope,
       regr_intercept(y.spread_pct, x.spread_pct) AS intercept,
       CASE WHEN slope > 0.01 AND slope < 0.99 THEN ln(0.5) / ln(slope) END AS half_life_minutes
FROM spreads x
JOIN spreads y ON y.trading_pair = x.trading_pair
    AND y.minute_start = x.minute_start + INTERVAL 1 MINUTE
GROUP BY x.trading_pair
HAVING count(*) >= 5 AND max(x.spread_pct) - min(x.spread_pct) > 0.001
   AND max(y.spread_pct) - min(y.spread_pct) > 0.001
