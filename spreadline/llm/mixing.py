"""Interleave sources according to target weights using proportionate-fair (Pfair) scheduling.

A source with weight w is split into blocks. Block i (zero-based) is released at slot floor(i / w)
and is due before slot ceil((i + 1) / w). Assigning each slot to the released block with the
earliest deadline meets all deadlines (Baruah et al., 1996), so after any t slots a source has
received more than w * t - 1 and fewer than w * t + 1 of them.

Weights are converted to integer shares of a period, after which the schedule repeats. A single
period is precomputed, regardless of corpus size, and used as a lookup table for document slots.
"""

import heapq
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, xxhash64

from spreadline.llm.frames import deduplicate_by_id, with_exclusive_prefix_sum
from spreadline.sources.literal import create_literal_df

# Together these limit the broadcast schedule to about a million rows of three numeric columns.
MAX_SOURCES = 10_000
_SLOTS_PER_SOURCE = 100
_MIN_PERIOD = 10_000

Weights = Mapping[str | None, float]


def mix_sources(
    docs: DataFrame,
    weights: Weights | None = None,
    *,
    damping: float = 0.5,
    block_docs: int = 4,
    shortfall: float = 0.01,
    seed: int = 0,
) -> DataFrame:
    """Interleave documents (`doc_id`, `source`) into one stream that follows target weights.

    Each source's documents are shuffled using `seed` and grouped into blocks of `block_docs`.
    `weights` defaults to the `damped_weights` of the per-source block counts. Returns one row per
    document with `doc_id`, `source`, `target_weight` (after rounding to integer shares), `block`,
    the block's `release`, `deadline` and `slot`, the document's zero-based `position` in the
    stream, and `selected`.

    Documents are never repeated. `selected` marks the mixture, which ends once exhausted sources
    account for more than `shortfall` of the total weight. The remaining documents are still
    assigned positions, skipping the slots of exhausted sources. Deadline ties are broken by
    ascending source name.

    Null is treated as a separate source, keyed by `None` in `weights`. Sources without a positive
    weight are not selected and have null schedule columns. Document text is not read. Rows with a
    null id are dropped; for duplicate ids, the row with the maximum source value is kept. Other
    columns are ignored, and empty input produces empty output.
    """
    if block_docs < 1 or not all(
        0 <= weight < math.inf for weight in (weights or {}).values()
    ):
        raise ValueError(
            "need blocks of at least one document, and finite weights from 0 up"
        )
    spark = docs.sparkSession
    unique_docs = deduplicate_by_id(docs, "doc_id", "source").withColumn(
        "source", expr("string(source)")
    )
    source_sizes = (
        unique_docs.groupBy("source").count().limit(MAX_SOURCES + 1).collect()
    )
    if len(source_sizes) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources; merge them into coarser ones first"
        )

    block_counts = {name: math.ceil(size / block_docs) for name, size in source_sizes}
    weights = damped_weights(block_counts, damping) if weights is None else weights
    names = [name for name in block_counts if weights.get(name, 0) > 0]
    names.sort(key=lambda name: (name is None, name))
    shares = to_integer_weights([weights[name] for name in names])
    schedule = earliest_deadline_first(shares)
    period = sum(shares)
    cutoff_slot = _find_cutoff_slot(
        schedule, [block_counts[name] for name in names], shortfall
    )

    source_lookup = create_literal_df(
        spark,
        "name string, lane int, share long",
        zip(names, range(len(names)), shares),
    )
    slot_lookup = create_literal_df(
        spark,
        "lane int, turn long, turn_slot long",
        (
            (source_idx, *assignment)
            for source_idx, slots in enumerate(schedule)
            for assignment in enumerate(slots)
        ),
    )
    docs_with_shares = unique_docs.join(
        broadcast(source_lookup), col("source").eqNullSafe(col("name")), "left"
    )
    shuffled = docs_with_shares.dropna(subset="lane").withColumn(
        "lot", xxhash64("doc_id", lit(seed))
    )
    scheduled = (
        with_exclusive_prefix_sum(shuffled, "rank", "lane", ["lot", "doc_id"], lit(1))
        .withColumn("block", expr(f"rank div {block_docs}"))
        .withColumn("turn", col("block") % col("share"))
        .join(broadcast(slot_lookup), ["lane", "turn"])
        .withColumn("slot", expr(f"block div share * {period} + turn_slot"))
        .select(
            "doc_id", "source", "share", "rank", "block", "slot", lit(0).alias("stream")
        )
    )
    positioned = with_exclusive_prefix_sum(
        scheduled, "position", "stream", ["slot", "rank"], lit(1)
    ).select(
        "doc_id",
        "source",
        (col("share") / period).alias("target_weight"),
        "block",
        expr(f"block * {period} div share").alias("release"),
        expr(f"((block + 1) * {period} + share - 1) div share").alias("deadline"),
        "slot",
        "position",
        (col("slot") < cutoff_slot).alias("selected"),
    )
    excluded = docs_with_shares.filter(col("lane").isNull()).select(
        "doc_id",
        "source",
        lit(0.0).alias("target_weight"),
        lit(False).alias("selected"),
    )
    return positioned.unionByName(excluded, allowMissingColumns=True)


def damped_weights(sizes: Mapping[str | None, int], damping: float) -> Weights:
    """Weight sources by size, downweighting those larger than the mean.

    A `damping` of 0 leaves them unchanged, 1 caps them at the mean, and 0.5 gives the geometric
    mean of the two. Small sources are not upweighted, as exhausting them ends the mixture early.
    """
    mean = sum(sizes.values()) / max(len(sizes), 1)
    return {
        name: size * min(1.0, mean / size) ** damping for name, size in sizes.items()
    }


def to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Convert weights to approximately proportional positive integers whose sum is the period."""
    period = max(_MIN_PERIOD, _SLOTS_PER_SOURCE * len(weights))
    total = math.fsum(weights)
    use_exact_weights = total <= period and all(
        weight == int(weight) for weight in weights
    )
    shares = [
        max(1, round(weight if use_exact_weights else weight / total * period))
        for weight in weights
    ]
    divisor = math.gcd(*shares)
    return [share // divisor for share in shares]


def earliest_deadline_first(shares: Sequence[int]) -> list[list[int]]:
    """Return the slots assigned to each source's blocks within one period."""
    period = sum(shares)
    schedule = [[] for _ in shares]
    release_queue = [(0, source_idx) for source_idx in range(len(shares))]
    ready_queue = []
    for slot in range(period):
        while release_queue and release_queue[0][0] <= slot:
            _, source_idx = heapq.heappop(release_queue)
            deadline = -(
                -(len(schedule[source_idx]) + 1) * period // shares[source_idx]
            )
            heapq.heappush(ready_queue, (deadline, source_idx))
        _, source_idx = heapq.heappop(ready_queue)
        schedule[source_idx].append(slot)
        heapq.heappush(
            release_queue,
            (len(schedule[source_idx]) * period // shares[source_idx], source_idx),
        )
    return schedule


def _find_cutoff_slot(
    schedule: list[list[int]], block_counts: list[int], shortfall: float
) -> int:
    """Return the first empty slot at which over `shortfall` of the weight, or all, is exhausted."""
    period = sum(map(len, schedule))
    first_empty_slots = sorted(
        (count // len(slots) * period + slots[count % len(slots)], len(slots))
        for slots, count in zip(schedule, block_counts)
    )
    cutoff_slot = exhausted_shares = 0
    for cutoff_slot, share in first_empty_slots:
        exhausted_shares += share
        if exhausted_shares > shortfall * period:
            break
    return cutoff_slot
