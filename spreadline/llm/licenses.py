"""Detect SPDX tags and license notices, and evaluate whether a document is allowed to be used."""

import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spreadline.llm.batches import iter_text_slices
from spreadline.llm.frames import text_bytes
from spreadline.llm.words import NOT_ALPHANUMERIC, WordBatch, split_words

# Maps each normalized notice phrase to its license family.
LICENSE_NOTICES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "the unlicense": "unlicense",
    "cc0 1 0": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "all rights reserved": "proprietary",
}
SPDX_TAG = "spdx license identifier"
UNKNOWN = "unknown"
PERMISSIVE = frozenset({"mit", "apache", "bsd", "isc", "unlicense", "cc0", "cc-by"})

# False positive probability: the chance that a notice or tag is not about the document's license.
_NOTICE_DOUBT, _TAG_DOUBT = 0.3, 0.05
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(rb"[ \t:]*([()]|[a-z0-9]+(?:[.-][a-z0-9]+)*\+?)")
# Matches the text between two alternative notices, as in "X, version 2.0, or under the Y".
_LICENSE_CHOICE_PATTERN = re.compile(
    rb"(?:[^.\n]|\.\d){0,40}\bor\b(?! later| any later)[^.\n]{0,40}"
)
_RESULT_SCHEMA = """
    doc_id long, n_words long, findings array<struct<word long, phrase string>>,
    labels array<string>, expression string, allowed boolean, score double
"""


class LicenseExpression(NamedTuple):
    """A canonical license expression, its license families, and whether it is allowed."""

    text: str
    labels: frozenset[str]
    allowed: bool
    precedence: int = 4


class _Finding(NamedTuple):
    first: int
    end: int
    phrase: str


def scan_licenses(docs: DataFrame, accepted: Collection[str] = PERMISSIVE) -> DataFrame:
    """Scan each row (`doc_id`, `text`) for SPDX tags and the phrases in `LICENSE_NOTICES`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    Returns `doc_id`, `n_words`, all `findings` with their zero-based word offsets, the sorted
    family `labels`, the document's license `expression`, whether it is `allowed`, and a confidence
    `score` from 0 to 1 that the document declares a license.

    Findings are combined with AND, except that notices joined by "or" in one sentence are combined
    with OR. Nested phrases resolve to the longest match. See `evaluate_expression` for `accepted`.
    A tag with a malformed expression is labeled `unknown`. If there are no findings, `expression`
    and `allowed` are null.

    Each row is scanned independently and in full, without a shuffle, so duplicate rows and null ids
    pass through. Null text is treated as empty. Other columns are ignored, and empty input produces
    empty output.
    """
    schema = StructType.fromDDL(_RESULT_SCHEMA)
    scan = partial(_scan, accepted=frozenset(accepted), schema=to_arrow_schema(schema))
    return docs.select(col("doc_id").cast("long"), text_bytes()).mapInArrow(
        scan, schema
    )


def get_license_family(identifier: str) -> str:
    """Return a lowercase SPDX identifier's family (`gpl` for `gpl-3.0-only`), or `unknown`."""
    matches = (
        label
        for label in LICENSE_NOTICES.values()
        if f"{identifier}-".startswith(f"{label}-")
    )
    return max(matches, key=len, default=UNKNOWN)


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert infix tokens to postfix using the shunting-yard algorithm.

    `with` has the highest precedence and `or` the lowest. Raises `ValueError` on malformed input.
    """
    output = []
    operator_stack = []
    needs_operand = True
    for token in tokens:
        if needs_operand == (token in _PRECEDENCE or token == ")"):
            raise ValueError(f"{token!r} is out of place")
        if needs_operand:
            needs_operand = token == "("
            (operator_stack if needs_operand else output).append(token)
            continue
        while operator_stack and _PRECEDENCE.get(
            operator_stack[-1], 0
        ) >= _PRECEDENCE.get(token, 1):
            output.append(operator_stack.pop())
        if needs_operand := token != ")":
            operator_stack.append(token)
        elif operator_stack:
            operator_stack.pop()
        else:
            raise ValueError("a parenthesis closes that was never opened")
    if needs_operand or "(" in operator_stack:
        raise ValueError("the expression is incomplete")
    return output + operator_stack[::-1]


def evaluate_expression(
    tokens: Iterable[str], accepted: Collection[str]
) -> LicenseExpression:
    """Evaluate lowercase tokens as a license expression; raise `ValueError` if it is invalid.

    `accepted` lists families (`mit`), identifiers (`gpl-2.0-only`), or either one with a license
    exception (`gpl with classpath-exception-2.0`). An exception can only add permissions.
    """
    stack = []
    for token in to_postfix(tokens):
        if token in _PRECEDENCE:
            right, left = stack.pop(), stack.pop()
            stack.append(_apply_operator(token, left, right, accepted))
        else:
            label = get_license_family(token)
            stack.append(
                LicenseExpression(
                    token, frozenset([label]), token in accepted or label in accepted
                )
            )
    return stack[0]


def _apply_operator(
    operator: str,
    left: LicenseExpression,
    right: LicenseExpression,
    accepted: Collection[str],
) -> LicenseExpression:
    precedence = _PRECEDENCE[operator]
    operands = [
        f"({operand.text})" if operand.precedence < precedence else operand.text
        for operand in (left, right)
    ]
    text = f" {operator.upper()} ".join(operands)
    if operator != "with":
        allowed = (all if operator == "and" else any)([left.allowed, right.allowed])
        return LicenseExpression(text, left.labels | right.labels, allowed, precedence)
    if min(left.precedence, right.precedence) <= precedence:
        raise ValueError("'with' joins one licence and one exception")
    exception_accepted = any(
        f"{name} with {right.text}" in accepted for name in (left.text, *left.labels)
    )
    return LicenseExpression(
        text, left.labels, left.allowed or exception_accepted, precedence
    )


def _scan(
    batches: Iterable[pa.RecordBatch], accepted: frozenset[str], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    automaton = ahocorasick.Automaton()
    for phrase in (*LICENSE_NOTICES, SPDX_TAG):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()

    for batch in iter_text_slices(batches):
        words = split_words(batch["text"].to_pylist(), NOT_ALPHANUMERIC, lower=True)
        rows = [
            {
                "doc_id": doc_id,
                "n_words": count,
                "findings": [],
                "labels": [],
                "score": 0.0,
            }
            for doc_id, count in zip(
                batch["doc_id"].to_pylist(), words.counts().tolist()
            )
        ]
        for doc_idx, findings in _find_notices(automaton, words).items():
            outermost = _drop_nested_findings(findings)
            expression = evaluate_expression(
                _build_expression_tokens(outermost, words), accepted
            )
            false_positive_probs = [
                _TAG_DOUBT if finding.phrase == SPDX_TAG else _NOTICE_DOUBT
                for finding in outermost
            ]
            rows[doc_idx] |= {
                "findings": sorted(
                    (finding.first - words.first[doc_idx], finding.phrase)
                    for finding in findings
                ),
                "labels": sorted(expression.labels),
                "expression": expression.text,
                "allowed": expression.allowed,
                "score": 1 - np.prod(false_positive_probs),
            }
        yield pa.RecordBatch.from_pylist(rows, schema)


def _find_notices(
    automaton: ahocorasick.Automaton, words: WordBatch
) -> dict[int, list[_Finding]]:
    joined_words, space_offsets = words.spaced()
    findings_by_doc = defaultdict(list)
    for last_byte, phrase in automaton.iter(joined_words.decode("latin-1")):
        first, end = np.searchsorted(
            space_offsets, [last_byte - len(phrase) - 1, last_byte]
        ).tolist()
        doc_idx = words.text_of(first)
        if end <= words.first[doc_idx + 1]:
            findings_by_doc[doc_idx].append(_Finding(first, end, phrase))
    return findings_by_doc


def _drop_nested_findings(findings: list[_Finding]) -> list[_Finding]:
    outermost = []
    for finding in sorted(findings, key=lambda finding: (finding.first, -finding.end)):
        if not outermost or finding.end > outermost[-1].end:
            outermost.append(finding)
    return outermost


def _build_expression_tokens(findings: list[_Finding], words: WordBatch) -> list[str]:
    """Combine a document's findings into the tokens of a single license expression."""
    clauses, prev_end, prev_is_notice = [], 0, False
    for finding in findings:
        start = words.start[finding.first]
        end = words.end[finding.end - 1]
        if start < prev_end:
            continue
        if finding.phrase == SPDX_TAG:
            tokens, end = _parse_spdx_expression(words.data, end)
            clauses.append(tokens)
        elif prev_is_notice and _LICENSE_CHOICE_PATTERN.fullmatch(
            words.data, prev_end, start
        ):
            if LICENSE_NOTICES[finding.phrase] not in clauses[-1]:
                clauses[-1] += ["or", LICENSE_NOTICES[finding.phrase]]
        else:
            clauses.append([LICENSE_NOTICES[finding.phrase]])
        prev_end = end
        prev_is_notice = finding.phrase != SPDX_TAG
    unique_clauses = dict.fromkeys(map(tuple, clauses))
    return [token for clause in unique_clauses for token in ("and", "(", *clause, ")")][
        1:
    ]


def _parse_spdx_expression(data: bytes, offset: int) -> tuple[list[str], int]:
    """Parse from `offset` to the line end or trailing prose; return the tokens and end offset."""
    tokens, depth, end = [], 0, offset
    while match := _TOKEN_PATTERN.match(data, end):
        token = match[1].decode()
        depth += (token == "(") - (token == ")")
        is_complete = tokens and tokens[-1] not in ("(", *_PRECEDENCE)
        if depth < 0 or (is_complete and token not in (")", *_PRECEDENCE)):
            break
        tokens.append(token)
        end = match.end()
    try:
        evaluate_expression(tokens, ())
    except ValueError:
        return [UNKNOWN], end
    return tokens, end
