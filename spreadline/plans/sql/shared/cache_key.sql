-- The cache key of `trading_pair` and `ts`.
'arbitrage:' || trading_pair || ':' || replace({{shared/time_text}}, 'T', ' ')
