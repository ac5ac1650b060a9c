"""Compute connected components from an edge list."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from spreadline.llm.batches import columns
from spreadline.llm.frames import settle, prepare_for_skew_join

EDGE_SCHEMA = "id long, root long"

_EDGE_BATCH_SIZE = 1 << 20


def find_local_roots(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each id's component. Edges (`left`, `right`) index into `ids`."""
    unique_ids, nodes = np.unique(ids, return_inverse=True)
    parent = np.arange(len(unique_ids))
    left, right = nodes[left], nodes[right]
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return unique_ids[parent[nodes]]


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each `id` to the minimum id in its component, as `root`. Roots themselves get no row.

    Every edge must point from an `id` to a smaller `root`. Each iteration contracts the edges in a
    partition to stars and then applies pointer jumping, until the graph is a star forest. Edges
    are partitioned by their larger endpoint, so the centre of a large star is not a hot key.
    """
    while True:
        partitioned_df = (
            edges_df.select("id", "root").repartition("id").sortWithinPartitions("id")
        )
        edges_df = settle(
            partitioned_df.mapInArrow(_contract_partition, EDGE_SCHEMA), "links"
        )
        if _is_star_forest(edges_df):
            return edges_df
        parents_df = prepare_for_skew_join(
            edges_df.groupBy("id").agg(F.min("root")).toDF("root", "onward")
        )
        edges_df = edges_df.join(parents_df, "root", "left").withColumn(
            "root", coalesce("onward", "root")
        )


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.selectExpr(
        "stack(2, id, 1, 0, root, 0, 1) AS (node, is_leaf, is_centre)"
    )
    role_counts_df = endpoints_df.groupBy("node").agg(
        (F.sum("is_leaf") + F.max("is_centre")).alias("roles")
    )
    return not role_counts_df.filter("roles > 1").count()


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pending, num_rows = [], 0
    for batch in batches:
        pending.append(batch)
        num_rows += len(batch)
        if num_rows >= _EDGE_BATCH_SIZE:
            # Keep the last id's edges buffered, since the next batch may contain more of them.
            ids = batch["id"].to_numpy()
            split = int(np.searchsorted(ids, ids[-1]))
            yield _contract_to_stars([*pending[:-1], batch.slice(0, split)])
            pending = [batch.slice(split)]
            num_rows = len(batch) - split
    if pending:
        yield _contract_to_stars(pending)


def _contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(columns(pa.concat_batches(batches), "id", "root"))
    ids, nodes = np.unique(endpoints, return_inverse=True)
    roots = find_local_roots(ids, *np.split(nodes, 2))
    return pa.record_batch({"id": ids, "root": roots}).filter(ids != roots)
