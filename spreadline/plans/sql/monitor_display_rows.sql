SELECT trading_pair, buy_exchange AS buy_at, sell_exchange AS sell_at,
       CASE WHEN isfinite(buy_price) THEN printf('$%.2f', buy_price) END AS buy_price_text,
       CASE WHEN isfinite(sell_price) THEN printf('$%.2f', sell_price) END AS sell_price_text,
       printf('%.2f%%', profit_pct) AS profit_text, strftime(ts, '%H:%M:%S') AS clock_text
FROM {{monitor_latest_per_pair}}
