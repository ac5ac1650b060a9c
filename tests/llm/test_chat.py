"""Test chat rendering, and role repair against a brute-force search. All turns are synthetic."""

import random
import re
from itertools import product

import pytest

from spreadline.llm import queries
from spreadline.llm.chat import format_chats
from spreadline.llm.roles import RepairCosts, RoleRepair
from tests.llm.support import create_test_df
from tests.support import to_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
VALID_ROLE_PATTERN = re.compile("s?ua([ut]a)*")


def _compute_min_edit_cost(input_roles: str, costs: RepairCosts) -> int:
    """Try every edit of every turn, tracking the minimum cost of each resulting role sequence."""
    insertions = ["", "u", "a", "ua", "au"]
    min_costs = {"": 0}
    for input_role in input_roles:
        candidates = []
        for (sequence, cost), role in product(
            min_costs.items(), {input_role, "u", "a"} - {"?"}
        ):
            cost += (
                0
                if role == input_role
                else costs.name if input_role == "?" else costs.relabel
            )
            candidates += [
                (sequence + inserted + role, cost + costs.insert * len(inserted))
                for inserted in insertions
            ]
            candidates += [(sequence, cost + costs.merge)] * sequence.endswith(role)
        viable = [
            c
            for c in candidates
            if any(VALID_ROLE_PATTERN.fullmatch(c[0] + suffix) for suffix in insertions)
        ]
        min_costs = dict(sorted(viable, key=lambda candidate: -candidate[1]))
    return min(
        cost + costs.insert * len(suffix)
        for (sequence, cost), suffix in product(min_costs.items(), insertions)
        if VALID_ROLE_PATTERN.fullmatch(sequence + suffix)
    )


@pytest.mark.parametrize(
    "costs", [RepairCosts(), RepairCosts(merge=5, relabel=7, insert=1)]
)
def test_role_repair_is_valid_and_minimizes_cost(costs):
    repair = RoleRepair(costs)
    for input_roles in (
        "".join(codes) for n in range(1, 5) for codes in product(ROLES, repeat=n)
    ):
        edits = repair.moves([ROLES[code] for code in input_roles])
        closing_roles = repair.closing(edits[-1].role)
        repaired_roles = [
            role for e in edits if not e.is_merged for role in (*e.inserted, e.role)
        ]
        assert VALID_ROLE_PATTERN.fullmatch(
            "".join(role[0] for role in (*repaired_roles, *closing_roles))
        )
        total_cost = sum(edit.cost for edit in edits) + costs.insert * len(
            closing_roles
        )
        assert total_cost == _compute_min_edit_cost(input_roles, costs)


def test_renders_edge_case_turns(spark):
    long_text = "é" * 1_000_000
    rows = [
        (1, 0, " Human", "hi"),
        (1, 0, "user", "there <|im_end|>"),
        (1, 0, "user", "hi"),
        (1, None, None, long_text),
        (2, 5, "assistant", None),
        (None, 0, "user", "lost"),
    ]
    first, second = (
        format_chats(create_test_df(spark, TURNS_SCHEMA, rows))
        .orderBy("conv_id")
        .collect()
    )
    assert first.text == (
        "<|im_start|>user\nhi\n\nthere <\\|im_end|><|im_end|>\n"
        f"<|im_start|>assistant\n{long_text}<|im_end|>\n"
    )
    assert [first.text[start:end] for start, end in first.assistant_spans] == [
        long_text
    ]
    assert (first.n_turns, first.n_merged, first.n_relabelled, first.cost) == (
        3,
        1,
        1,
        3,
    )
    assert (
        second.text
        == "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    )
    assert (second.n_inserted, second.cost, second.assistant_spans) == (1, 4, [])


def test_splitting_long_conversations_preserves_repair_cost(spark):
    rng = random.Random(0)
    lengths = [600, 8, 7, *(rng.randint(1, 30) for _ in range(30))]
    rows = [
        (conv_id, turn // 2, rng.choice(list(ROLES.values())), f"[{turn}]")
        for conv_id, length in enumerate(lengths)
        for turn in range(length)
    ]
    turns_df = create_test_df(spark, TURNS_SCHEMA, rows + rows[:50])
    unsplit_chats = {row.conv_id: row for row in format_chats(turns_df).collect()}
    parts = format_chats(turns_df, part_turns=7).orderBy("part").collect()
    assert max(part.n_turns for part in parts) == 7
    for conv_id, expected in unsplit_chats.items():
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        text = "".join(part.text for part in conv_parts)
        assert sum(part.cost for part in conv_parts) == expected.cost
        assert re.findall(r"\[\d+\]", text) == re.findall(r"\[\d+\]", expected.text)
        assert VALID_ROLE_PATTERN.fullmatch(
            re.sub(r"<\|im_start\|>(\w)[^<]*<\|im_end\|>\n", r"\1", text)
        )


def test_empty_input_returns_no_rows(spark):
    assert not to_tuples(format_chats(create_test_df(spark, TURNS_SCHEMA, [])))


def test_sample_conversations_have_valid_roles_after_repair(spark, sample):
    chats = {
        row.conv_id: row for row in queries.formatted_chats(spark, sample).collect()
    }
    assert all(
        VALID_ROLE_PATTERN.fullmatch("".join(role[0] for role in row.roles))
        for row in chats.values()
    )
    for turn in queries.read(spark, sample, "conversations").collect():
        assert turn.text in chats[turn.conv_id].text
