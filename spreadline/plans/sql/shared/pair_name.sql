-- The pair name of `raw_symbol` under `payload_shape`.
CASE WHEN payload_shape = 'map' AND contains(raw_symbol, 'XBT') THEN 'BTC/USDT'
     WHEN payload_shape IN ('list', 'map') THEN replace(raw_symbol, 'USDT', '/USDT')
     WHEN payload_shape = 'nested' THEN replace(raw_symbol, '-USD', '/USDT') END
