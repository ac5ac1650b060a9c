SELECT trading_pair, exchange, price, observed_at, seq
FROM {{shared/usable_quotes}}
QUALIFY row_number() OVER (PARTITION BY trading_pair, exchange ORDER BY observed_at DESC, seq DESC) = 1
