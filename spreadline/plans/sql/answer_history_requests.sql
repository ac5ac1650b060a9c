SELECT request_id, count(ts) AS match_count, max(ts) AS newest_ts, max(profit_pct) AS best_profit_pct
FROM api_requests r
LEFT JOIN stored_opportunities s
    ON s.trading_pair = r.trading_pair AND ts <= requested_at
    AND epoch_us(ts) > epoch_us(requested_at) - coalesce(period_hours, 1) * 3600000000
    AND isfinite(profit_pct) AND profit_pct >= coalesce(min_profit, 0)
WHERE endpoint = 'history'
GROUP BY request_id
