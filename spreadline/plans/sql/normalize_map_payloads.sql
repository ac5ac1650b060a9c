SELECT payload_id, observed_at, exchange, raw_symbol, trading_pair, price
FROM {{shared/payload_quotes}}
WHERE payload_shape = 'map'
