SELECT trading_pair, count(*) AS row_count, min(ts) AS oldest_ts, max(ts) AS newest_ts,
       last(profit_pct ORDER BY ts) AS newest_profit_pct
FROM stored_opportunities
GROUP BY trading_pair
