"""Two nudges to the optimizer, for costs that it cannot see."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from spreadline.session import SHUFFLE_PARTITIONS_KEY


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose expressions later filters cannot copy.

    The optimizer pushes a filter below a projection by inlining the projected expressions, which
    would parse a JSON body again for every condition on it. It cannot do that through a generator,
    so the new columns are passed through one that yields them unchanged.
    """
    others = [name for name in rows.columns if name not in columns]
    return rows.withColumns(columns).select(*others, inline(array(struct(*columns))))


def repartition_by_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Shuffle by `keys` at the session's full width, ahead of a step that multiplies its rows.

    Adaptive execution would size the tasks by their input, and so use too few of them.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)), *keys
    )
