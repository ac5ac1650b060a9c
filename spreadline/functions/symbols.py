"""Trading pair helpers: symbol normalization, asset extraction and wildcard matching."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, substring_index, when

LIST, NESTED, MAP = "list", "nested", "map"

# Quote currency suffix for each payload shape, and the canonical suffix used in pair names.
QUOTE_SUFFIXES = {LIST: "USDT", NESTED: "-USD", MAP: "USDT"}
CANONICAL_QUOTE_SUFFIX = "/USDT"

# Map-shaped feeds use an alias for bitcoin; any symbol containing it maps to this pair.
BITCOIN_ALIAS = "XBT"
BITCOIN_PAIR = "BTC/USDT"

_WILDCARD_TO_LIKE = str.maketrans(
    {"*": "%", "?": "_", "%": r"\%", "_": r"\_", "\\": "\\\\"}
)


def normalize_symbol(shape: Column, symbol: Column) -> Column:
    """Convert an exchange symbol to its canonical `BASE/QUOTE` name; null for an unknown shape."""
    pair = when((shape == MAP) & symbol.contains(BITCOIN_ALIAS), BITCOIN_PAIR)
    for known_shape, suffix in QUOTE_SUFFIXES.items():
        normalized = replace(symbol, lit(suffix), lit(CANONICAL_QUOTE_SUFFIX))
        pair = pair.when(shape == known_shape, normalized)
    return pair


def base_asset(pair: Column) -> Column:
    """Extract the base asset from a `BASE/QUOTE` pair."""
    return substring_index(pair, "/", 1)


def quote_asset(pair: Column) -> Column:
    """Extract the quote asset from a `BASE/QUOTE` pair."""
    return substring_index(pair, "/", -1)


def is_valid_pair(pair: Column) -> Column:
    """Check whether a pair name is two distinct, non-empty assets separated by a single slash."""
    return pair.rlike(r"\A[^/]+/[^/]+\z") & (base_asset(pair) != quote_asset(pair))


def matches_wildcards(text: Column, pattern: str) -> Column:
    """Check whether `text` fully matches `pattern` (`*`: any characters, `?`: exactly one)."""
    return text.like(pattern.translate(_WILDCARD_TO_LIKE))
