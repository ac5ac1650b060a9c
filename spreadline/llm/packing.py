"""Pack ordered documents into token sequences, choosing cut points by dynamic programming."""

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit

from spreadline.llm.batches import (
    BroadcastValue,
    split_buffer,
    iter_groups,
    counts_to_offsets,
    expand_counts,
    iter_text_slices,
)
from spreadline.llm.frames import (
    deduplicate_by_id,
    settle,
    text_bytes,
    with_exclusive_prefix_sum,
)
from spreadline.llm.tokens import CachingEncoder, TokenBatch
from spreadline.session import SHUFFLE_PARTITIONS_KEY

# Caps the broadcast array of run start ids at 32 MiB; larger corpora get larger runs instead.
# The array is not needed when an explicit document order is given.
MAX_RUNS = 1 << 22

# Overhead added to each document's text size, so that runs of empty documents are also bounded.
_BYTES_PER_DOCUMENT = 16
_SEQUENCES_PER_RUN = 1 << 32
_MAX_POSITION = (1 << 63) - 1
# Sentences longer than _LONG_SENTENCE tokens may be cut every _CUT_STRIDE tokens.
_LONG_SENTENCE, _CUT_STRIDE = 48, 16
_PIECE_SCHEMA = """
    doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary
"""


@dataclass(frozen=True)
class PackingOptions:
    """Sequence length, end-of-document token id and cut penalties used for packing.

    Penalties are measured in padding tokens. A cut at a document boundary costs nothing, a cut at
    a sentence or line boundary costs `sentence_penalty`, and a mid-sentence cut costs
    `truncation_penalty`. The corpus is packed in independent runs of about `run_bytes` of text.
    """

    length: int = 1024
    end_id: int = 0
    sentence_penalty: int = 8
    truncation_penalty: int = 32
    run_bytes: int = 2 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    options: PackingOptions = PackingOptions(),
    order: DataFrame | None = None,
) -> DataFrame:
    """Tokenize documents (`doc_id`, `text`) and split the token stream into sequences.

    Returns one row per document piece: `doc_id`, `start` (token offset in the document), `length`,
    `doc_tokens` (including the end token), `sequence_id`, `offset` (within the sequence), and `ids`
    as little-endian 32-bit integers. Sequence ids increase in stream order, with a gap after each
    run. Within a run, the cuts minimize the sum of padding and penalties.

    Documents are ordered by id, or by `position` if `order` (`doc_id`, `position`) is given. Ties
    are broken by id, and documents without a position sort last. The texts are shuffled once, or
    twice with `order`, and the result does not depend on the input partitioning.

    A null or empty text yields only the end token, and a long text spans multiple sequences. Rows
    with a null id are dropped, and duplicate ids keep the maximum text. Other columns are ignored,
    and empty input returns an empty DataFrame.
    """
    if (
        options.length < 1
        or min(options.sentence_penalty, options.truncation_penalty) < 0
    ):
        raise ValueError("a sequence must hold a token, and no penalty may be negative")
    spark = docs.sparkSession
    encoder = BroadcastValue(spark, CachingEncoder(tokenizer_path))
    texts = deduplicate_by_id(docs, "doc_id", "text").select("doc_id", text_bytes())
    if order is None:
        texts_with_runs = _assign_runs_by_id(texts, options.run_bytes)
    else:
        texts_with_runs = _assign_runs_by_position(texts, order, options.run_bytes)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            _pack_run(run, encoder.get(), options)
            for run in iter_groups(batches, "run")
        )
        # The worker is reused by later tasks, and NumPy cannot use memory held by Arrow's pool.
        pa.default_memory_pool().release_unused()

    return (
        texts_with_runs.repartitionById(
            int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)), col("run").cast("int")
        )
        .sortWithinPartitions("run", "position", "doc_id")
        .mapInArrow(pack_partition, _PIECE_SCHEMA)
    )


def find_min_cost_cuts(
    candidates: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Select the minimum-cost cuts from ascending `candidates`, at most `length` apart.

    The first and last candidates are always selected. Total padding is the number of sequences
    times `length`, minus the token count, so the cost of reaching a candidate is `length`, plus its
    penalty, plus the minimum cost among candidates in the preceding `length` tokens. A monotonic
    queue gives this sliding-window minimum in amortized constant time.
    """
    predecessors = [0] * len(candidates)
    queue = deque([(0, candidates[0], 0)])
    for i in range(1, len(candidates)):
        position = candidates[i]
        while queue[0][1] < position - length:
            queue.popleft()
        cost, _, predecessors[i] = queue[0]
        cost += length + penalties[i]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, i))

    path = [len(candidates) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [candidates[i] for i in reversed(path)]


def _estimate_document_sizes(texts: DataFrame) -> DataFrame:
    return texts.select(
        "doc_id", (F.length("text") + _BYTES_PER_DOCUMENT).alias("bytes")
    )


def _with_byte_offsets(sizes: DataFrame, *order: str) -> DataFrame:
    stream = sizes.withColumn("stream", lit(0))
    return with_exclusive_prefix_sum(
        stream, "bytes_before", "stream", order, col("bytes")
    )


def _assign_runs_by_position(
    texts: DataFrame, order: DataFrame, run_bytes: int
) -> DataFrame:
    """Add `position` and `run`, computed on a narrow projection and joined back to the texts."""
    positions = order.groupBy("doc_id").agg(
        F.min("position").cast("long").alias("position")
    )
    sizes = _estimate_document_sizes(texts).join(positions, "doc_id", "left")
    sizes = sizes.withColumn("position", coalesce("position", lit(_MAX_POSITION)))
    byte_offsets = _with_byte_offsets(settle(sizes, "sizes"), "position", "doc_id")
    run = expr(f"bytes_before div {run_bytes}").alias("run")
    return texts.join(byte_offsets.select("doc_id", "position", run), "doc_id")


def _assign_runs_by_id(texts: DataFrame, run_bytes: int) -> DataFrame:
    """Add `position` and `run` by binary search on run start ids, without shuffling the texts."""
    sizes = settle(_estimate_document_sizes(texts), "sizes")
    total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 0
    run = expr(f"bytes_before div {max(run_bytes, total_bytes // MAX_RUNS + 1)}")
    first_docs = (
        _with_byte_offsets(sizes, "doc_id")
        .groupBy(run)
        .agg(F.min("doc_id").alias("first"))
    )
    first_ids = first_docs.select("first").toArrow()["first"].to_numpy()
    run_start_ids = BroadcastValue(texts.sparkSession, np.sort(first_ids))

    @arrow_udf("long")
    def lookup_run(doc_id: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(run_start_ids.get(), doc_id.to_numpy(), side="right") - 1
        )

    return texts.withColumns({"position": col("doc_id"), "run": lookup_run("doc_id")})


def _tokenize(run: pa.RecordBatch, encoder: CachingEncoder, end_id: int) -> TokenBatch:
    """Tokenize the documents in a run, appending `end_id` to each."""
    parts = [
        encoder.encode(batch["text"].to_pylist()) for batch in iter_text_slices([run])
    ]
    offsets = counts_to_offsets([len(part.ids) for part in parts])
    text_ends = np.concatenate(
        [part.text_ends + offset for part, offset in zip(parts, offsets)]
    )
    sentence_ends = np.concatenate(
        [part.sentence_ends + offset for part, offset in zip(parts, offsets)]
    )
    return TokenBatch(
        np.insert(np.concatenate([part.ids for part in parts]), text_ends, end_id),
        text_ends + np.arange(1, len(text_ends) + 1),
        sentence_ends + np.searchsorted(text_ends, sentence_ends, side="right"),
    )


def _find_candidate_cuts(
    tokens: TokenBatch, options: PackingOptions
) -> tuple[list[int], list[int]]:
    """Return the candidate cut positions, ascending from 0, and their penalties."""
    doc_bounds = np.append(0, tokens.text_ends)
    boundaries = np.sort(np.concatenate([doc_bounds, tokens.sentence_ends]))
    sentence_lengths = np.diff(boundaries)
    stride = min(_CUT_STRIDE, options.length)
    is_long = sentence_lengths > min(_LONG_SENTENCE, options.length)
    sentence_idx, cut_idx = expand_counts(
        np.where(is_long, (sentence_lengths - 1) // stride, 0)
    )
    cuts_by_type = (
        doc_bounds,
        tokens.sentence_ends,
        boundaries[sentence_idx] + (cut_idx + 1) * stride,
    )

    penalties = [0, options.sentence_penalty, options.truncation_penalty]
    candidates, first_idx = np.unique(np.concatenate(cuts_by_type), return_index=True)
    return (
        candidates.tolist(),
        np.repeat(penalties, [len(cuts) for cuts in cuts_by_type])[first_idx].tolist(),
    )


def _pack_run(
    run: pa.RecordBatch, encoder: CachingEncoder, options: PackingOptions
) -> pa.RecordBatch:
    tokens = _tokenize(run, encoder, options.end_id)
    cuts = np.array(
        find_min_cost_cuts(*_find_candidate_cuts(tokens, options), options.length)
    )
    doc_starts = np.append(0, tokens.text_ends)
    piece_bounds = np.union1d(cuts, doc_starts)
    piece_starts = piece_bounds[:-1]
    doc_idx = np.searchsorted(doc_starts, piece_starts, side="right") - 1
    sequence_idx = np.searchsorted(cuts, piece_starts, side="right") - 1
    return pa.record_batch(
        {
            "doc_id": run["doc_id"].take(doc_idx),
            "start": piece_starts - doc_starts[doc_idx],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(doc_starts)[doc_idx],
            "sequence_id": run["run"][0].as_py() * _SEQUENCES_PER_RUN + sequence_idx,
            "offset": piece_starts - cuts[sequence_idx],
            "ids": split_buffer(tokens.ids, 4 * piece_bounds).cast(pa.binary()),
        }
    )
