SELECT message_id, exchange, ts, trading_pair, price, is_usable FROM {{shared/message_entries}}
