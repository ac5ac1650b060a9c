"""Default settings shared by the collector, the detector and the serving layer."""

from datetime import timedelta

# Profit thresholds, in percent of the buy price, for storing, caching and showing to traders.
DETECTION_THRESHOLD_PCT = 0.01
CACHE_THRESHOLD_PCT = 0.01
STRONG_PROFIT_PCT = 0.5

# Cache key prefix and entry TTL.
CACHE_KEY_PREFIX = "arbitrage"
CACHE_TTL = timedelta(seconds=3600)

# Maximum accepted delay between a snapshot message's event time and its arrival.
ALLOWED_LATENESS = timedelta(minutes=1)

# Collector delays after a tick and after an error, and the minimum price count to publish a pair.
POLL_INTERVAL = timedelta(seconds=1)
ERROR_BACKOFF = timedelta(seconds=5)
MIN_EXCHANGES = 2

# Default query parameters for the serving layer.
HISTORY_HOURS = 1
HISTORY_MIN_PROFIT_PCT = 0.0
PERFORMANCE_HOURS = 24

# Reference asset used to value all other assets.
HOME_ASSET = "USDT"
