"""DDL schema strings for the tables and topics shared between jobs."""

OPPORTUNITY_KEY = ("trading_pair", "ts")
OPPORTUNITY_FIELDS = (
    "ts",
    "trading_pair",
    "buy_exchange",
    "sell_exchange",
    "buy_price",
    "sell_price",
    "profit_pct",
    "volume_limit",
)

OPPORTUNITIES_SCHEMA = (
    "ts timestamp_ntz, trading_pair string, buy_exchange string, sell_exchange string, "
    "buy_price double, sell_price double, profit_pct double, volume_limit double"
)
OPPORTUNITY_WRITES_SCHEMA = f"write_id bigint, batch_id bigint, {OPPORTUNITIES_SCHEMA}"

VENUES_SCHEMA = "exchange string, payload_shape string, api_url string, fee_pct double"
VENUE_SYMBOLS_SCHEMA = "collector_id bigint, exchange string, raw_symbol string"
WATCHED_PAIRS_SCHEMA = "collector_id bigint, trading_pair string"
TICKS_SCHEMA = "tick_id bigint, collector_id bigint, tick_at timestamp_ntz"
PAYLOADS_SCHEMA = (
    "payload_id bigint, collector_id bigint, exchange string, request_symbol string, "
    "fetched_at timestamp_ntz, body string"
)
QUOTES_SCHEMA = "seq bigint, observed_at timestamp_ntz, exchange string, trading_pair string, price double"
MESSAGES_SCHEMA = "message_id bigint, arrived_at timestamp_ntz, message binary"

CACHE_ENTRIES_SCHEMA = "cache_key string, payload string, cached_at timestamp_ntz"
CACHE_WRITES_SCHEMA = f"cache_write_id bigint, {CACHE_ENTRIES_SCHEMA}"
REQUESTS_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, endpoint string, trading_pair string, "
    "period_hours int, min_profit double"
)
