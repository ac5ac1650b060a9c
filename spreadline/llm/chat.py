"""Repair conversation role sequences at minimum edit cost and render them for training."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    create_map,
    expr,
    lit,
    lower,
    make_valid_utf8,
    sort_array,
    struct,
    trim,
    try_element_at,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spreadline.llm.frames import bloom_join_by_id, settle, with_exclusive_prefix_sum
from spreadline.llm.roles import ASSISTANT, START, STATES, RepairCosts, RoleRepair

# Maps common lowercase role aliases to canonical roles.
ROLE_NAMES = {
    "system": "system",
    "developer": "system",
    "user": "user",
    "human": "user",
    "assistant": "assistant",
    "model": "assistant",
    "bot": "assistant",
    "tool": "tool",
    "function": "tool",
}

_MAX_TURN = (1 << 63) - 1
_ROW_BATCH_SIZE = 256
_TURN_FIELDS = ("turn", "role", "text")
_RESULT_SCHEMA = """
    conv_id long, part long, text string, roles array<string>,
    assistant_spans array<struct<start long, end long>>,
    n_turns long, n_merged long, n_relabelled long, n_inserted long, cost long
"""


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters, the separator for merged turns, and the special-token escape rule."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    between: str = "\n\n"
    escape: tuple[str, str] = ("<|", "<\\|")


def format_chats(
    turns_df: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
) -> DataFrame:
    """Repair and render conversations given as (`conv_id`, `turn`, `role`, `text`) rows.

    A valid conversation starts with an optional system message followed by a user message, has an
    assistant reply to every user or tool message, and ends with the assistant. A repair merges a
    turn into the previous message, relabels a turn, or inserts an empty message; it drops no text.

    Returns `conv_id`, `part`, the rendered `text`, the `roles` of the messages that start in it,
    `assistant_spans` (character ranges to train on), `n_turns`, a count per edit type, and the
    total `cost`. A conversation longer than `part_turns` turns is split into parts, numbered from
    0, whose texts concatenate to the full transcript. The repair is still globally optimal: each
    part is reduced to a cost matrix, and only the matrices are combined to solve for the states at
    part boundaries.

    Turns are ordered by `turn`, nulls last, with ties broken by role and text. Duplicate rows are
    removed. Roles are normalized with `ROLE_NAMES`; null or unknown roles are inferred. Null text
    is treated as empty, and text is never truncated. Rows with a null `conv_id` are dropped. Other
    columns are ignored, and empty input produces empty output.
    """
    if part_turns < 1:
        raise ValueError("a part needs at least one turn")
    role_map = create_map(*(lit(name) for pair in ROLE_NAMES.items() for name in pair))
    turns_df = turns_df.where(col("conv_id").isNotNull()).select(
        col("conv_id").cast("long"),
        coalesce(col("turn").cast("long"), lit(_MAX_TURN)).alias("turn"),
        try_element_at(role_map, lower(trim("role"))).alias("role"),
        coalesce(make_valid_utf8("text"), lit("")).alias("text"),
    )
    counts_df = turns_df.groupBy("conv_id").count()
    long_ids_df = settle(
        counts_df.where(col("count") > part_turns).select("conv_id"), "long-chats"
    )

    if long_ids_df.count():
        split_df = _split_long_conversations(
            bloom_join_by_id(turns_df, long_ids_df, "conv_id", "left_semi"),
            costs,
            part_turns,
        )
        parts_df = _group_conversations(
            bloom_join_by_id(turns_df, long_ids_df, "conv_id", "left_anti")
        ).unionByName(split_df)
    else:
        parts_df = _group_conversations(turns_df)
    schema = StructType.fromDDL(_RESULT_SCHEMA)
    render = partial(
        _render_batches, costs=costs, template=template, schema=to_arrow_schema(schema)
    )
    return parts_df.mapInArrow(render, schema)


def _collect_sorted(*fields: str) -> Column:
    return sort_array(collect_list(struct(*fields)))


def _group_conversations(turns_df: DataFrame) -> DataFrame:
    defaults = {"part": lit(0), "entry": lit(START), "goal": lit(None).cast("string")}
    return (
        turns_df.groupBy("conv_id")
        .agg(_collect_sorted(*_TURN_FIELDS).alias("turns"))
        .withColumns(defaults)
    )


def _split_long_conversations(
    turns_df: DataFrame, costs: RepairCosts, part_turns: int
) -> DataFrame:
    """Split conversations into parts, each with its entry and goal states in the optimal repair."""
    numbered_df = with_exclusive_prefix_sum(
        turns_df.distinct(), "number", "conv_id", _TURN_FIELDS, lit(1)
    )
    by_part = numbered_df.groupBy(
        "conv_id", expr(f"number div {part_turns}").alias("part")
    )

    @arrow_udf("array<double>")
    def compute_cost_matrices(part_roles: pa.Array) -> pa.Array:
        matrices = map(RoleRepair(costs).crossing_costs, part_roles.to_pylist())
        return pa.array(matrices, pa.list_(pa.float64()))

    boundaries_df = (
        by_part.agg(_collect_sorted("number", "role")["role"].alias("roles"))
        .select("conv_id", "part", compute_cost_matrices("roles").alias("matrix"))
        .groupBy("conv_id")
        .applyInArrow(
            lambda parts: _solve_boundary_states(parts, costs),
            "conv_id long, part long, entry string, goal string",
        )
    )
    return by_part.agg(_collect_sorted(*_TURN_FIELDS).alias("turns")).join(
        boundaries_df, ["conv_id", "part"]
    )


def _solve_boundary_states(parts: pa.Table, costs: RepairCosts) -> pa.Table:
    """Find boundary states with the same Viterbi search used within a part, one step per part."""
    parts = parts.sort_by("part")
    values = parts["matrix"].combine_chunks().flatten().to_numpy()
    min_costs = np.where(np.array(STATES) == START, 0, np.inf)
    backpointers = []
    for matrix in values.reshape(-1, len(STATES), len(STATES)):
        path_costs = min_costs[:, None] + matrix
        backpointers.append(path_costs.argmin(axis=0).astype(np.int8).tobytes())
        min_costs = path_costs.min(axis=0)

    get_closing_roles = RoleRepair(costs).closing
    path = [
        np.argmin(
            min_costs
            + [costs.insert * len(get_closing_roles(state)) for state in STATES]
        )
    ]
    for predecessors in reversed(backpointers):
        path.append(predecessors[path[-1]])
    entry_states = [STATES[state] for state in path[:0:-1]]
    goal_states = pa.array([*entry_states[1:], None], pa.string())
    return pa.table(
        {
            "conv_id": parts["conv_id"],
            "part": parts["part"],
            "entry": entry_states,
            "goal": goal_states,
        }
    )


def _render_batches(
    batches: Iterable[pa.RecordBatch],
    costs: RepairCosts,
    template: ChatTemplate,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    repair = RoleRepair(costs)
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            parts = batch.slice(start, _ROW_BATCH_SIZE).to_pylist()
            rows = [_render_part(part, repair, costs, template) for part in parts]
            yield pa.RecordBatch.from_pylist(rows, schema)


def _render_part(
    part: dict, repair: RoleRepair, costs: RepairCosts, template: ChatTemplate
) -> dict:
    turns = [turn for turn, _ in groupby(part["turns"])]
    moves = repair.moves([turn["role"] for turn in turns], part["entry"], part["goal"])
    builder = _TranscriptBuilder(template, part["entry"])
    for turn, move in zip(turns, moves):
        if move.is_merged:
            builder.write(template.between)
        else:
            builder.begin(*move.inserted, move.role)
        builder.say(turn["text"])
    closing_roles = ()
    if part["goal"] is None:
        closing_roles = repair.closing(builder.speaker)
        builder.begin(*closing_roles)
        builder.write(template.closing)
    return {
        "conv_id": part["conv_id"],
        "part": part["part"],
        "text": "".join(builder.pieces),
        "roles": builder.roles,
        "assistant_spans": builder.assistant_spans,
        "n_turns": len(turns),
        "n_merged": sum(move.is_merged for move in moves),
        "n_relabelled": sum(
            move.role != turn["role"] for turn, move in zip(turns, moves)
        ),
        "n_inserted": sum(len(move.inserted) for move in moves) + len(closing_roles),
        "cost": sum(move.cost for move in moves) + costs.insert * len(closing_roles),
    }


class _TranscriptBuilder:
    """Builds a transcript incrementally. A message is closed only when the next one begins."""

    def __init__(self, template: ChatTemplate, speaker: str):
        self.template = template
        self.speaker = speaker
        self.length = 0
        self.pieces = []
        self.roles = []
        self.assistant_spans = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def begin(self, *roles: str) -> None:
        for role in roles:
            if self.speaker != START:
                self.write(self.template.closing)
            self.write(self.template.opening.format(role=role))
            self.roles.append(role)
            self.speaker = role

    def say(self, text: str) -> None:
        start = self.length
        self.write(text.replace(*self.template.escape))
        if self.speaker == ASSISTANT and text:
            self.assistant_spans.append((start, self.length))
