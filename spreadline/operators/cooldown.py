"""Throttle each pair's events so that emitted events are at least one cooldown apart.

Whether an event is emitted depends on the previously emitted one, so the rule is sequential. To
avoid processing a hot pair in a single task, it is applied in three steps:

1. For each time block, map every possible first emitted event to the resulting last emitted event.
   Most starts lead to the same end, so few of these transitions (`hops`) remain.
2. For each pair, scan the transitions in order to get the cooldown expiry on entry to each block.
3. For each block, select the events to emit from that expiry onward.

Step 2 streams through one small row per block, in linear time and constant memory.
"""

from collections.abc import Iterable, Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    get,
    least,
    lit,
    max_by,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from spreadline.functions.times import MICROSECOND, bucket_start, epoch_micros
from spreadline.operators.evaluation import with_pushdown_barrier

COOLDOWNS_PER_BLOCK = 10
# Per-pair state: the cooldown expiry in epoch microseconds and the current suppressed event count.
COOLDOWN_STATE_SCHEMA = "trading_pair string, opens_at bigint, suppressed bigint"

_NO_COOLDOWN = -(2**63)
_BLOCK_STATE_COLUMNS = ("opens_at", "suppressed", "next_opens_at", "next_suppressed")


def group_into_blocks(events: DataFrame, cooldown: timedelta) -> DataFrame:
    """Collect arrays of events, timestamps and `next` eligible event indices per pair and block.

    Events must have `trading_pair` and `ts` columns and be unique on that combination.
    """
    cooldown_window = (
        Window.partitionBy("trading_pair", "block")
        .orderBy("micros")
        .rangeBetween(Window.unboundedPreceding, cooldown // MICROSECOND - 1)
    )
    return (
        events.withColumns({"event": struct("*"), "micros": epoch_micros(col("ts"))})
        .withColumn("block", bucket_start("ts", COOLDOWNS_PER_BLOCK * cooldown))
        .withColumn("next", count("*").over(cooldown_window).cast("int"))
        .groupBy("trading_pair", "block")
        .agg(
            sort_array(collect_list(struct("micros", "next", "event"))).alias("sorted")
        )
        .select("trading_pair", "block", "sorted.micros", "sorted.next", "sorted.event")
    )


def compute_block_states(
    blocks: DataFrame, initial_states: DataFrame, cooldown: timedelta
) -> DataFrame:
    """Compute each pair's cooldown state before and after every block from `group_into_blocks`.

    `initial_states` follows `COOLDOWN_STATE_SCHEMA`. Pairs missing from it start with no cooldown.
    """
    cooldown_micros = cooldown // MICROSECOND

    def scan_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_pair, state = None, (_NO_COOLDOWN, 0)
        for batch in batches:
            state_rows = []
            for pair, _, event_count, transitions, *initial_state in zip(
                *batch.to_pydict().values()
            ):
                previous_state = state if pair == current_pair else (_NO_COOLDOWN, 0)
                if transitions is None:
                    state = tuple(initial_state)
                elif transition := next(
                    (t for t in transitions if t["start"] >= previous_state[0]), None
                ):
                    state = (transition["end"] + cooldown_micros, transition["after"])
                else:
                    state = (previous_state[0], previous_state[1] + event_count)
                current_pair = pair
                state_rows.append((*previous_state, *state))
            key_cols = {name: batch[name] for name in ("trading_pair", "block")}
            yield pa.record_batch(
                key_cols | dict(zip(_BLOCK_STATE_COLUMNS, map(list, zip(*state_rows))))
            )

    summaries = _add_block_transitions(blocks).select(
        "trading_pair", "block", size("micros"), "hops"
    )
    schema = (
        "trading_pair string, block timestamp_ntz, "
        + " long, ".join(_BLOCK_STATE_COLUMNS)
        + " long"
    )
    return (
        summaries.unionByName(initial_states, allowMissingColumns=True)
        .repartition("trading_pair")
        .sortWithinPartitions("trading_pair", "block")
        .mapInArrow(scan_blocks, schema)
        .dropna(subset="block")
    )


def get_final_states(block_states: DataFrame) -> DataFrame:
    """Return each pair's final state from `compute_block_states`, in `COOLDOWN_STATE_SCHEMA`."""
    final_state_cols = (
        max_by(f"next_{name}", "block").alias(name)
        for name in ("opens_at", "suppressed")
    )
    return block_states.groupBy("trading_pair").agg(*final_state_cols)


def select_emitted_events(blocks: DataFrame, block_states: DataFrame) -> DataFrame:
    """Return emitted events; `suppressed_before` counts those dropped since the previous one."""

    def append_next_index(indices: Column, _: Column) -> Column:
        return array_append(indices, get("next", element_at(indices, -1)))

    first_eligible_index = size(
        F.filter("micros", lambda micros: micros < col("opens_at"))
    )
    candidate_indices = aggregate(
        _block_steps(), array(first_eligible_index), append_next_index
    )
    emitted_indices = F.filter(candidate_indices, lambda index: index < size("micros"))
    previous_index = coalesce(get("chain", col("step") - 1), -1 - col("suppressed"))
    return (
        with_pushdown_barrier(
            blocks.join(block_states, ["trading_pair", "block"]), chain=emitted_indices
        )
        .select("*", posexplode("chain").alias("step", "index"))
        .withColumn("event", get("event", "index"))
        .select(
            "event.*", (col("index") - previous_index - 1).alias("suppressed_before")
        )
    )


def _block_steps() -> Column:
    return sequence(lit(1), lit(COOLDOWNS_PER_BLOCK))


def _add_block_transitions(blocks: DataFrame) -> DataFrame:
    """Add `hops`: each possible `end`, its latest `start` and the number of events `after` it."""
    event_count = size("micros")

    def advance_index(index: Column, _: Column) -> Column:
        return when(get("next", index) < event_count, get("next", index)).otherwise(
            index
        )

    def build_transition(end: Column, start: Column) -> Column:
        time_bounds = get("micros", start).alias("start"), get("micros", end).alias(
            "end"
        )
        suppressed_after = (event_count - 1 - end).alias("after")
        return when(
            ~end.eqNullSafe(get("ends", start + 1)),
            struct(*time_bounds, suppressed_after),
        )

    start_indices = sequence(lit(0), least(get("next", 0), event_count - 1))
    end_indices = transform(
        start_indices, lambda start: aggregate(_block_steps(), start, advance_index)
    )
    with_end_indices = with_pushdown_barrier(blocks, ends=end_indices)
    return with_end_indices.withColumn(
        "hops", array_compact(transform("ends", build_transition))
    )
