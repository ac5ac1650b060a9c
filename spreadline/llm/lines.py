"""Deduplicate sequences of consecutive lines across the corpus, keeping the first occurrence."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    array_repeat,
    array_size,
    arrays_zip,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from spreadline.llm.frames import (
    bloom_join_by_id,
    deduplicate_by_id,
    settle,
    prepare_for_skew_join,
)


def remove_repeated_lines(docs: DataFrame, *carried: str, window: int = 3) -> DataFrame:
    """Remove every line in a sliding window of lines that duplicates an earlier window.

    Text is split on line feeds and lines must match exactly. Windows are ordered by `doc_id`, then
    by line number. They overlap, are computed on the original input, and are compared by a 128-bit
    hash; whitespace-only windows are ignored. Returns one row per document with `doc_id`, the
    remaining `text`, the original `n_lines`, `n_removed`, and the pass-through `carried` columns.

    Text shorter than one window is unchanged, and null text stays null with zero lines. Text with
    all lines removed becomes empty. Runtime is linear in the text length. Rows with a null id are
    dropped; for duplicate ids, the row with the maximum text value is kept. Other columns are
    ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one line")
    docs = deduplicate_by_id(docs, "doc_id", "text", *carried)
    lines = split("text", "\n")

    windows = _hash_line_windows(docs.select("doc_id", lines.alias("lines")), window)
    position = struct("doc_id", "start")
    duplicate_windows = (
        windows.groupBy("high", "low")
        .agg(F.min(position).alias("first"), count("*").alias("occurrences"))
        .filter("occurrences > 1")
    )
    coverage_masks = (
        windows.join(prepare_for_skew_join(duplicate_windows), ["high", "low"])
        .filter(position > col("first"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list("start")).alias("starts"))
        .select("doc_id", _line_coverage_mask(col("starts"), window).alias("covered"))
    )

    packed_docs = docs.select(
        "doc_id", "text", struct("doc_id", *carried).alias("carried")
    )
    mask = col("covered")
    remaining_lines = F.filter(
        lines, lambda _, line_idx: ~get(mask, line_idx).eqNullSafe(True)
    )
    n_removed = array_size(F.filter(mask, lambda is_covered: is_covered))
    return bloom_join_by_id(
        packed_docs, settle(coverage_masks, "covers"), "doc_id", "left"
    ).select(
        "doc_id",
        when(mask.isNull(), col("text"))
        .otherwise(array_join(remaining_lines, "\n"))
        .alias("text"),
        zeroifnull(array_size(lines)).cast("long").alias("n_lines"),
        zeroifnull(n_removed).cast("long").alias("n_removed"),
        *(col("carried")[name].alias(name) for name in carried),
    )


def _hash_line_windows(docs: DataFrame, window: int) -> DataFrame:
    """Build sliding windows by zipping shifted line arrays, and compute two hashes per window."""
    n_windows = greatest(array_size("lines") - window + 1, lit(0))
    windows = arrays_zip(
        *(F.slice("lines", offset + 1, n_windows) for offset in range(window))
    )
    content = concat_ws("\n", *(col("window")[str(offset)] for offset in range(window)))
    return (
        docs.select("doc_id", posexplode(windows).alias("start", "window"))
        .filter(content.rlike(r"\S"))
        .select(
            "doc_id",
            "start",
            xxhash64(content).alias("high"),
            xxhash64(lit(1), content).alias("low"),
        )
    )


def _line_coverage_mask(starts: Column, window: int) -> Column:
    """Build a per-line boolean mask from sorted window starts, up to the last covered line."""

    def build_mask_segment(start: Column, prev_start: Column) -> Column:
        gap = array_repeat(lit(False), start - prev_start - window)
        return concat(
            gap, array_repeat(lit(True), least(start - prev_start, lit(window)))
        )

    prev_starts = F.slice(array_prepend(starts, -window), 1, array_size(starts))
    return flatten(zip_with(starts, prev_starts, build_mask_segment))
