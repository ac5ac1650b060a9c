SELECT payload_id, observed_at, exchange, raw_symbol, trading_pair, price
FROM {{shared/good_entries}}
WHERE payload_shape = 'list'
QUALIFY entry_no = max(entry_no) OVER (PARTITION BY payload_id, raw_symbol)
