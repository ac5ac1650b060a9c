"""Test license scanning against regexes and Python boolean logic. All notices are synthetic."""

import random
import re

import pytest

from spreadline.llm import queries
from spreadline.llm.licenses import PERMISSIVE, evaluate_expression, scan_licenses
from tests.llm.support import create_test_df
from tests.support import assert_same_rows, get_physical_plan, to_tuples

TEXTS_SCHEMA = "doc_id long, text string"
BASE_LICENSE_TOKENS = {
    "mit": [b"mit", b"license"],
    "apache": [b"apache", b"license"],
    "gpl": [b"general", b"public", b"license"],
}


def _tokenize(text: str) -> list[str]:
    return re.findall(r"[()]|[^()\s]+", text.lower())


def _generate_expression(rng: random.Random, depth: int) -> tuple[str, bool]:
    """Return a random OR of unparenthesized AND clauses, along with its expected truth value."""
    if not depth or rng.random() < 0.4:
        return rng.choice(
            [("mit", True), ("gpl-3.0", False), ("gpl-2.0+ with linking", True)]
        )
    clauses = [
        [_generate_expression(rng, depth - 1) for _ in range(rng.randint(1, 3))]
        for _ in range(rng.randint(1, 2))
    ]
    text = " or ".join(
        " and ".join(operand for operand, _ in clause) for clause in clauses
    )
    return f"({text})", any(all(value for _, value in clause) for clause in clauses)


def test_expressions_respect_precedence_and_round_trip():
    rng = random.Random(0)
    allowed_licenses = {"mit", "gpl with linking"}
    for _ in range(300):
        text, expected = _generate_expression(rng, 3)
        result = evaluate_expression(_tokenize(text), allowed_licenses)
        assert result.allowed == expected
        assert evaluate_expression(_tokenize(result.text), allowed_licenses) == result


@pytest.mark.parametrize(
    "text",
    ["", "mit or", "and mit", "(mit", "mit)", "()", "mit isc", "(mit or isc) with x"],
)
def test_rejects_malformed_expressions(text):
    with pytest.raises(ValueError):
        evaluate_expression(_tokenize(text), PERMISSIVE)


def test_combines_tags_and_notices_into_one_expression(spark):
    tag = "SPDX-License-Identifier:"
    cases = [
        (None, None, None),
        ("", None, None),
        ("submit licenses to the MIT", None, None),
        ("License: none", None, None),
        (
            f"/* {tag} (GPL-2.0-only OR MIT) AND ISC */",
            "(gpl-2.0-only OR mit) AND isc",
            True,
        ),
        (
            f"({tag} Apache-2.0 WITH LLVM-exception)",
            "apache-2.0 WITH llvm-exception",
            True,
        ),
        (f"{tag} CC-BY-NC-4.0 for this text", "cc-by-nc-4.0", False),
        (f"{tag} MIT OR\nthe next line", "unknown", False),
        (f"{tag} LicenseRef-Own", "licenseref-own", False),
        (
            "Apache License, Version 2.0, or the GNU General Public License.",
            "apache OR gpl",
            True,
        ),
        ("MIT License. Or not. All rights reserved.", "mit AND proprietary", False),
        ("the GNU Lesser General\nPublic--License", "lgpl", False),
        ("filler " * 300_000 + "mit license " * 2000, "mit", True),
    ]
    rows = [(doc_id, text) for doc_id, (text, *_) in enumerate(cases)]
    expected = [(doc_id, *result) for doc_id, (_, *result) in enumerate(cases)]
    actual_df = scan_licenses(
        create_test_df(spark, TEXTS_SCHEMA, [*rows, rows[0], (None, "cc by")])
    )
    assert_same_rows(
        actual_df.select("doc_id", "expression", "allowed"),
        [*expected, expected[0], (None, "cc-by", True)],
    )
    assert all((0 < row.score <= 1) == bool(row.labels) for row in actual_df.collect())
    assert not to_tuples(scan_licenses(create_test_df(spark, TEXTS_SCHEMA, [])))


def test_report_locates_base_notices_without_shuffle(spark, sample, tmp_path):
    edge_cases = [
        "MIT_license éMIT license",
        "lesser general public license\x7fmit\x00LICENSE",
        None,
    ]
    docs_df = queries.read(spark, sample, "documents").select("doc_id", "text")
    docs_df = docs_df.union(
        create_test_df(spark, TEXTS_SCHEMA, enumerate(edge_cases, -9)).select(
            "doc_id", "text"
        )
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    expected = []
    for doc_id, text in to_tuples(docs_df):
        tokens = re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        matches = {
            start: label
            for label, phrase in BASE_LICENSE_TOKENS.items()
            for start in range(len(tokens))
            if tokens[start : start + len(phrase)] == phrase
        }
        match_bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(sorted(set(matches.values())))
        expected.append((doc_id, len(tokens), len(matches), *match_bounds, labels))

    report_df = queries.license_report(spark, str(tmp_path))
    assert_same_rows([row[:6] for row in to_tuples(report_df)], expected)
    assert to_tuples(report_df.filter("doc_id = -8").select("labels")) == [
        ("gpl,lgpl,mit",)
    ]
    assert "Exchange" not in get_physical_plan(report_df)
