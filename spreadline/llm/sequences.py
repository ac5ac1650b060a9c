"""Assemble packed document pieces into padded training sequences."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
)

from spreadline.llm.packing import PackingOptions


def assemble_sequences(
    pieces: DataFrame, options: PackingOptions = PackingOptions()
) -> DataFrame:
    """Build one row per sequence from `pack_documents` output, which must use the same `options`.

    Returns `sequence_id`, `ids` as little-endian 32-bit integers right-padded with the end token,
    and the `doc_ids` and `lengths` of the pieces, for deriving attention and loss masks.
    """
    piece = struct("offset", "doc_id", "length", "ids")
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    pad_token = lit(options.end_id.to_bytes(4, "little"))
    return (
        pieces.groupBy("sequence_id")
        .agg(sort_array(collect_list(piece)).alias("pieces"))
        .select(
            "sequence_id",
            rpad(token_ids, 4 * options.length, pad_token).alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )
