"""Join helpers for skewed keys and for lookup tables that may outgrow the broadcast limit."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    struct,
    zeroifnull,
)

from spreadline.functions.times import timestamp_literal
from spreadline.operators.evaluation import repartition_by_keys
from spreadline.session import SHUFFLE_PARTITIONS_KEY

MAX_BROADCAST_BYTES = 32 << 20
NUM_SALT_BUCKETS = 16


def can_broadcast(df: DataFrame) -> bool:
    """Check whether `df` is small enough to broadcast, estimating size from rows cast to strings."""
    row_bytes = octet_length(struct("*").cast("string")) + 8 * (len(df.columns) + 1)
    return df.agg(zeroifnull(F.sum(row_bytes))).first()[0] <= MAX_BROADCAST_BYTES


def build_key_filter(
    keys: DataFrame, ranged: str | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Build a semi-join filter on `keys`, broadcasting them when small to avoid a shuffle.

    If `ranged` names a timestamp column of `keys`, scans can also skip files outside its range.
    """
    in_range = lit(True)
    if ranged:
        min_ts, max_ts = keys.agg(F.min(ranged), F.max(ranged)).first()
        in_range = (
            col(ranged).between(timestamp_literal(min_ts), timestamp_literal(max_ts))
            if min_ts
            else lit(False)
        )
    filter_keys = broadcast(keys) if can_broadcast(keys) else keys.distinct()
    return lambda df: df.filter(in_range).join(filter_keys, keys.columns, "left_semi")


def salted_grid_join(
    left: DataFrame, right: DataFrame, on: str, *, by: tuple[str, str]
) -> DataFrame:
    """Run a many-to-many join, salting both sides to spread each key's cross product over tasks.

    The salts form a grid. Hashes of the two `by` columns assign left rows to grid rows and right
    rows to grid columns, so each matching pair of rows is joined in exactly one cell.
    """
    grid_size = math.isqrt(int(left.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))) + 1
    join_keys = [on, "grid_row", "grid_column"]

    def salt_and_replicate(
        df: DataFrame, hash_col: str, salt_col: str, replica_col: str
    ) -> DataFrame:
        salted = df.withColumn(salt_col, pmod(F.hash(hash_col), lit(grid_size)))
        return repartition_by_keys(
            salted.withColumn(replica_col, explode(lit(list(range(grid_size))))),
            *join_keys
        )

    joined = salt_and_replicate(left, by[0], *join_keys[1:]).join(
        salt_and_replicate(right, by[1], *join_keys[:0:-1]), join_keys
    )
    return joined.drop(*join_keys[1:])


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    salt_by: str
) -> DataFrame:
    """Join `df` to the deduplicated `lookup` table.

    The lookup is measured and broadcast if small enough. Otherwise the join is salted on the
    `salt_by` column of `df`, so that a hot collector or exchange key is spread across tasks.
    """
    if can_broadcast(lookup):
        return df.join(broadcast(lookup.distinct()), list(on), how)
    salted = df.withColumn("salt", pmod(F.hash(salt_by), lit(NUM_SALT_BUCKETS)))
    replicated_lookup = lookup.distinct().withColumn(
        "salt", explode(lit(list(range(NUM_SALT_BUCKETS))))
    )
    return salted.join(replicated_lookup, [*on, "salt"], how).drop("salt")
