-- Each pair's spread in a minute beside that of the following minute, if it has one.
WITH spreads AS {{shared/minute_spreads}}
SELECT here.minute_start, here.trading_pair, here.spread_pct, later.spread_pct AS next_spread_pct
FROM spreads here
LEFT JOIN spreads later ON later.trading_pair = here.trading_pair
    AND later.minute_start = here.minute_start + INTERVAL 1 MINUTE
