"""Validation, parsing and formatting of prices and percentages."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_repeat,
    concat,
    floor,
    get,
    greatest,
    lit,
    log2,
    lpad,
    ltrim,
    sequence,
    shiftright,
    size,
    transform,
    when,
    zeroifnull,
)

_DECIMAL_PATTERN = r"\A *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *\z"
# An integer-valued double has at most 309 digits, stored in groups that fit a long when doubled.
_GROUP_DIGITS, _GROUPS = 18, 18


def is_finite(value: Column) -> Column:
    """Check whether a double is neither NaN nor infinite. Spark sorts NaN above infinity."""
    return (value > -math.inf) & (value < math.inf)


def is_usable_price(price: Column) -> Column:
    """Check whether a price is finite and positive. Supports Parquet predicate pushdown."""
    return (price > 0) & (price < math.inf)


def parse_price(text: Column) -> Column:
    """Parse a decimal string as a finite, positive price, or return null.

    A plain cast would also accept `inf`, `1d` and hexadecimal, which are not valid exchange prices.
    """
    price = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & is_usable_price(price), price)


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted, non-empty array, averaging the middle two for even lengths."""
    length = size(values)
    lower = get(values, shiftright(length - 1, 1))
    upper = get(values, shiftright(length, 1))
    return lower / 2 + upper / 2


def decompose_double(value: Column) -> tuple[Column, Column]:
    """Split a finite double into an integer mantissa below 2 ** 57 and a base-2 exponent."""
    exponent = greatest(floor(log2(F.abs(value))) - 54, lit(-1074)).cast("int")
    return (value / F.pow(2, exponent)).cast("long"), exponent


def _format_whole_number(value: Column) -> Column:
    """Format an integer-valued double exactly, using repeated doubling beyond one digit group."""
    base, (mantissa, exponent) = 10**_GROUP_DIGITS, decompose_double(value)

    def double_groups(groups: Column, _: Column) -> Column:
        def double_with_carry(group: Column, index: Column) -> Column:
            has_carry = zeroifnull(get(groups, index + 1)) >= base // 2
            return group * 2 % base + has_carry.cast("int")

        return transform(groups, double_with_carry)

    zeros = array_repeat(lit(0).cast("long"), _GROUPS - 1)
    groups = aggregate(
        sequence(lit(1), exponent), array_append(zeros, mantissa), double_groups
    )
    padded = transform(
        groups, lambda group: lpad(group.cast("string"), _GROUP_DIGITS, "0")
    )
    digits = ltrim(array_join(padded, ""), lit("0"))
    return when(value < base, value.cast("long").cast("string")).otherwise(digits)


def _units_and_cents(value: Column) -> tuple[Column, Column]:
    """Split `abs(value)` into whole units and cents, rounding its exact binary value half to even.

    `round` and `bround` use the shortest decimal representation, so they treat 2.675 (actually
    2.67499...) as a tie. Here 200 times the fraction is compared with the midpoint as
    128 + 64 + 8 times the fraction; near a tie, none of those steps loses precision.
    """
    fraction = F.abs(value) % 1
    floored = floor(fraction * 100)
    midpoint_diff = fraction * 128 - (floored * 2 + 1) + fraction * 64 + fraction * 8
    cents = floored + when(midpoint_diff == 0, floored % 2).otherwise(
        (midpoint_diff > 0).cast("int")
    )
    return F.abs(value) - fraction + (cents == 100).cast("int"), cents % 100


def round_to_cents(value: Column) -> Column:
    """Round to two decimal places, matching `two_decimals_text`."""
    return two_decimals_text(value).cast("double")


def two_decimals_text(value: Column) -> Column:
    """Format a double with two decimal places and no thousands separators; null if not finite."""
    units, cents = _units_and_cents(value)
    sign = when(value.cast("string").startswith("-"), "-").otherwise("")
    digits = _format_whole_number(units)
    text = concat(sign, digits, lit("."), lpad(cents.cast("string"), 2, "0"))
    return when(is_finite(value), text)
