"""Strict JSON parsing and lossless JSON serialization.

`from_json` is lenient: it ignores text after the first value, accepts a single object as an array,
continues after some syntax errors and coerces any type into string fields. These helpers reject
such input. Each parses a second time only in the rare cases where the first result is ambiguous.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    left,
    lit,
    map_keys,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    when,
)

from spreadline.functions.numbers import is_finite

# Infinity literals that Spark's parser accepts, quoted or unquoted, but our formats do not.
NONSTANDARD_INFINITIES = ("+INF", "-INF", "+Infinity")

_DOCUMENT = "document"
_CLOSING = "end of document"
_STRING_LITERAL = r'"(?:[^"\\]++|\\.)*+"'
_NON_STRING_STARTS = '0123456789-[{tf"'


def _may_contain_nonstandard_infinity(text: Column) -> Column:
    """Cheaply pre-check for `NONSTANDARD_INFINITIES`, with no false negatives."""
    return text.contains("+I") | text.contains("-IN")


def parse_json_envelope(text: Column, schema: str) -> Column:
    """Parse `text` as a single value of `schema`; extract it with `unwrap_json_envelope`.

    The text is wrapped as the first member of an envelope object. The parser reaches the trailing
    sentinel member only if the text is a single complete value.
    """
    outside_strings = regexp_replace(text, _STRING_LITERAL, "")
    is_nonstandard = _may_contain_nonstandard_infinity(
        text
    ) & _may_contain_nonstandard_infinity(outside_strings)
    prefix = '{"members":{"' + _DOCUMENT + '":'
    suffix = ',"' + _CLOSING + '":null}}'
    return from_json(
        when(~is_nonstandard, concat(lit(prefix), text, lit(suffix))),
        f"members map<string, {schema}>, mishap string",
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "mishap"},
    )


def _is_valid_envelope(envelope: Column) -> Column:
    return map_keys(envelope["members"]).eqNullSafe(lit([_DOCUMENT, _CLOSING]))


def is_json(text: Column) -> Column:
    """Check whether `text` is exactly one JSON value of any type."""
    return _is_valid_envelope(parse_json_envelope(text, "string"))


def unwrap_json_envelope(envelope: Column, text: Column) -> Column:
    """Extract the value from a `parse_json_envelope` result, or null if `text` is invalid JSON.

    Struct fields with mismatched types are null.
    """
    is_valid = _is_valid_envelope(envelope) & (
        envelope["mishap"].isNull() | is_json(text)
    )
    return when(is_valid, envelope["members"][_DOCUMENT])


def _is_string_field(text: Column, name: str) -> Column:
    return schema_of_variant(from_json(text, f"{name} variant")[name]) == "STRING"


def get_string_field(document: Column, name: str, text: Column) -> Column:
    """Return a string field of the `document` parsed from `text`; null for other JSON types."""
    value = document[name]
    is_ambiguous = lit(_NON_STRING_STARTS).contains(left(value, lit(1)))
    return when(~is_ambiguous | _is_string_field(text, name), value)


def get_double_field(document: Column, name: str, text: Column) -> Column:
    """Return a double field of the `document` parsed from `text`; null for strings like "NaN"."""
    value = document[name]
    return when(
        value.isNull() | is_finite(value) | ~_is_string_field(text, name), value
    )


def to_json_object(
    fields: Mapping[str, Column], double_fields: Mapping[str, Column]
) -> Column:
    """Serialize `fields` followed by `double_fields` as a JSON object, including nulls.

    `to_json` would quote NaN and infinities, so consumers would read them as strings.
    """
    fields_json = to_json(
        struct(*(value.alias(name) for name, value in fields.items())),
        {"ignoreNullFields": "false"},
    )
    parts = [regexp_replace(fields_json, r"\}\z", "")]
    for name, value in double_fields.items():
        parts += [lit(f',"{name}":'), coalesce(value.cast("string"), lit("null"))]
    return concat(*parts, lit("}"))
