SELECT *, {{shared/time_text}} AS time_text,
       row_number() OVER (ORDER BY ts DESC) AS list_position, count(*) OVER () AS total_count
FROM stored_opportunities
WHERE trading_pair = 'BTC/USDT' AND isfinite(profit_pct) AND profit_pct >= 0
  AND ts > {{shared/now}} - INTERVAL 1 HOUR AND ts <= {{shared/now}}
