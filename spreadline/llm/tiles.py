"""Compare rows pairwise within groups, using bounded tiles to spread large groups across tasks.

A row's `load` is the fraction of one side of a tile that it occupies. Pairs exist only as a matrix
within a tile and are never materialized as rows.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from spreadline.llm.batches import columns, iter_groups
from spreadline.llm.components import EDGE_SCHEMA, find_local_roots
from spreadline.llm.frames import settle

LinkPredicate = Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]
"""Takes two record batches and returns a boolean matrix marking the linked row pairs."""

_PILOTS = 16


def map_tiles(
    df: DataFrame,
    compare: Callable[[pa.RecordBatch, pa.RecordBatch], pa.RecordBatch],
    schema: str,
    combine: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]] = iter,
) -> DataFrame:
    """Apply `compare` per tile, covering every left-right row pair in a group exactly once.

    `df` must have integer `group` and `id` columns, `load`, an `is_left` flag, and any columns that
    `compare` needs. It is scanned twice, so it should be materialized. `combine` can reduce the
    tile results within each task before they are emitted.
    """
    is_left = col("is_left")
    block_counts = df.groupBy("group").agg(
        _block_count(when(is_left, col("load"))).alias("left_blocks"),
        _block_count(when(~is_left, col("load"))).alias("right_blocks"),
    )

    def select_by_side(left_col: str, right_col: str) -> Column:
        return when(is_left, col(left_col)).otherwise(col(right_col))

    tiled_df = (
        df.join(settle(block_counts.dropna(), "grid"), "group")
        .withColumn("own", _block_id(select_by_side("left_blocks", "right_blocks")))
        .withColumn(
            "other", _explode_block_ids(select_by_side("right_blocks", "left_blocks"))
        )
        .withColumns(
            {"i": select_by_side("own", "other"), "j": select_by_side("other", "own")}
        )
        .select(*df.drop("load").columns, "i", "j")
    )

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_groups(batches, "group", "i", "j"):
            right_count = tile["is_left"].false_count
            if 0 < right_count < len(tile):
                yield compare(tile.slice(right_count), tile.slice(0, right_count))

    tile_keys = ("group", "i", "j")
    sorted_df = tiled_df.repartition(*tile_keys).sortWithinPartitions(
        *tile_keys, "is_left", "id"
    )
    return sorted_df.mapInArrow(lambda batches: combine(compare_tiles(batches)), schema)


def spanning_links(members: DataFrame, is_linked: LinkPredicate) -> DataFrame:
    """Return edges (`id`, `root`) with the same connected components as each group's linked pairs.

    `members` needs `group`, `id`, `load` and any columns that `is_linked` reads, and should be
    materialized.

    Each group is split into blocks, and a small sample of its members (the pilots) is replicated to
    every block. Members connected to the largest pilot component form the core and need no further
    comparison with each other, so a large cluster of near-duplicates takes linear time. Only
    non-core members are then compared with their whole group, which preserves connectivity.
    """
    group_stats = members.groupBy("group").agg(
        _block_count(col("load")).alias("blocks"),
        ceil(count("*") / _PILOTS).alias("pilot_step"),
        F.min("id").alias("oldest"),
    )
    joined_df = members.join(
        settle(group_stats.filter("blocks > 1"), "large-groups"), "group", "left"
    )
    is_sampled = pmod(xxhash64("id", "group"), col("pilot_step")) == 0
    pilots = joined_df.filter(is_sampled | (col("id") == col("oldest"))).withColumns(
        {"block": _explode_block_ids(col("blocks")), "is_pilot": lit(True)}
    )
    block_members = joined_df.withColumns(
        {"block": zeroifnull(_block_id(col("blocks"))), "is_pilot": lit(False)}
    )

    def link_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _link_block(block, is_linked)
            for block in iter_groups(batches, "group", "block")
        )

    block_links = (
        pilots.union(block_members)
        .select(*members.drop("load").columns, "block", "is_pilot")
        .repartition("group", "block")
        .sortWithinPartitions("group", "block", "id")
        .mapInArrow(link_blocks, f"group long, {EDGE_SCHEMA}, is_outside boolean")
    )
    block_links = settle(block_links, "block-links")
    edges = block_links.filter("id != root").select("id", "root")
    non_core_links = block_links.filter("is_outside")
    if not non_core_links.count():
        return edges

    non_core_members = members.join(non_core_links, ["group", "id"], "left_semi")
    candidates = non_core_members.withColumn("is_left", lit(True)).unionByName(
        members.withColumn("is_left", lit(False))
    )
    return edges.union(
        map_tiles(
            candidates,
            lambda left, right: _link_tile(left, right, is_linked),
            EDGE_SCHEMA,
        )
    )


def load_column(fraction: Column | float) -> Column:
    """Build a `load` column, cast to decimal so that its sum is deterministic across task retries."""
    return lit(fraction).cast("decimal(8, 7)").alias("load")


def _block_count(load: Column) -> Column:
    return ceil(F.sum(load)).cast("long")


def _block_id(num_blocks: Column) -> Column:
    return pmod(xxhash64("id"), num_blocks)


def _explode_block_ids(num_blocks: Column) -> Column:
    return explode(sequence(lit(0), num_blocks - 1))


def _link_block(block: pa.RecordBatch, is_linked: LinkPredicate) -> pa.RecordBatch:
    ids, is_pilot = columns(block, "id", "is_pilot")
    adjacency = is_linked(block, block)
    roots = find_local_roots(ids, *np.nonzero(np.triu(adjacency, 1)))
    is_outside = np.zeros(len(ids), bool)
    if is_pilot.any():
        # Use only pilot-to-pilot edges so that every block in the group selects the same core.
        pilot_roots = find_local_roots(
            ids[is_pilot], *np.nonzero(adjacency[is_pilot][:, is_pilot])
        )
        component_roots, component_sizes = np.unique(pilot_roots, return_counts=True)
        core_root = roots[ids == component_roots[component_sizes.argmax()]][0]
        is_outside = (roots != core_root) & ~is_pilot
    result = {
        "group": block["group"],
        "id": ids,
        "root": roots,
        "is_outside": is_outside,
    }
    return pa.record_batch(result).filter((ids != roots) | is_outside)


def _link_tile(
    left: pa.RecordBatch, right: pa.RecordBatch, is_linked: LinkPredicate
) -> pa.RecordBatch:
    ids = np.concatenate([left["id"].to_numpy(), right["id"].to_numpy()])
    left_indices, right_indices = np.nonzero(is_linked(left, right))
    roots = find_local_roots(ids, left_indices, right_indices + len(left))
    return pa.record_batch({"id": ids, "root": roots}).filter(ids != roots)
