SELECT payload_id, collector_id, observed_at, exchange, trading_pair, price
FROM {{shared/payload_quotes}}
