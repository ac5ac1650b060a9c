"""Identify the language of documents with a byte-level bidirectional GRU."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    greatest,
    inline_outer,
    length,
    lit,
    pmod,
    row_number,
    substring,
    when,
)

from spreadline.llm.batches import run_starts, expand_counts, iter_text_slices
from spreadline.llm.frames import hash_fraction, oversampling_fraction, text_bytes
from spreadline.llm.gru import PADDING, Network, train
from spreadline.sources.literal import create_literal_df

UNDETERMINED = "und"
# The network reads a text in consecutive segments of this many bytes.
SEGMENT_BYTES = 96

_LETTER_PATTERN = r"\p{L}"
_INFERENCE_BATCH_SIZE = 512
_TRAINING_BATCH_SIZE = 64
_RESULT_TYPES = {
    "lang_pred": "string",
    "score": "double",
    "probabilities": "array<double>",
    "byte_shares": "array<double>",
}


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier and its sorted labels. `network` is None if there are no labels."""

    languages: tuple[str, ...]
    network: Network | None

    def label_bytes(self, text: str) -> list[str]:
        """Return the most probable language for each byte of `text`."""
        data = text.encode()
        if not data or self.network is None:
            return [UNDETERMINED] * len(data)
        batch_probs = [
            self.network.probabilities(tokens)
            for _, tokens in _iter_segment_batches([data])
        ]
        labels = np.concatenate(
            [probs.argmax(axis=0).T.ravel() for probs in batch_probs]
        )
        return [self.languages[label] for label in labels[: len(data)]]

    def pool(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each language's mean byte probability and predicted share of bytes, per text."""
        totals = np.zeros((len(texts), 2, len(self.languages)))
        for text_indices, tokens in (
            _iter_segment_batches(texts) if self.network else ()
        ):
            probs = self.network.probabilities(tokens)
            is_predicted = (probs == probs.max(axis=0)) & (tokens != PADDING)
            sums = np.stack(
                [probs.sum(axis=1), is_predicted.sum(axis=1, dtype=np.uint8)]
            )
            starts = run_starts(text_indices)
            totals[text_indices[starts]] += np.add.reduceat(
                sums.transpose(2, 0, 1), starts, dtype=float
            )
        totals /= np.maximum(totals.sum(axis=2, keepdims=True), 0.5)
        return totals[:, 0], totals[:, 1]


def fit_language_model(
    labelled_df: DataFrame,
    *,
    sample_segments: int = 12000,
    units: int = 8,
    steps: int = 200,
) -> LanguageModel:
    """Train a classifier on (`text`, `lang`) rows, skipping any with a null `lang` or no letters.

    Samples at most `sample_segments` segments, stratified equally by language. Each comes from a
    different text, at an offset derived from the text's hash, so the model is independent of row
    order and partitioning. `units` is the hidden size per direction. If there are no usable rows,
    the returned model has no languages.
    """
    sample = _sample_segments(labelled_df, sample_segments)
    if not len(sample):
        return LanguageModel((), None)

    langs = sample["lang"].to_numpy()
    starts = run_starts(langs)
    counts = np.diff(starts, append=len(langs))
    tokens = np.hstack(
        [batch for _, batch in _iter_segment_batches(sample["segment"].to_pylist())]
    )
    rng = np.random.default_rng(0)

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        labels = rng.integers(len(starts), size=_TRAINING_BATCH_SIZE)
        return tokens[:, starts[labels] + rng.integers(counts[labels])], labels

    def sample_prefix_mask(length_factor: int) -> np.ndarray:
        cutoffs = rng.integers(
            4, length_factor * SEGMENT_BYTES, size=_TRAINING_BATCH_SIZE
        )
        return np.arange(SEGMENT_BYTES)[:, None] < cutoffs

    def next_batch() -> tuple[np.ndarray, np.ndarray]:
        # Splice about 1 in 4 segments to simulate mixed-language text, and truncate about 1 in 2.
        is_head = sample_prefix_mask(4)
        spliced, labels = (
            np.where(is_head, head, tail)
            for head, tail in zip(sample_batch(), sample_batch())
        )
        return np.where(sample_prefix_mask(2), spliced, PADDING), labels

    network = Network.random(units, len(starts), rng)
    train(network, next_batch, steps)
    return LanguageModel(tuple(langs[starts]), network)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of `text`, adding `lang_pred`, `score`, `probabilities`, `byte_shares`.

    The network classifies every byte, without truncation. `probabilities` is the mean per-byte
    distribution, and `byte_shares` is the fraction of bytes assigned to each language, which
    reveals mixed-language text. Both are ordered like `model.languages`. `lang_pred` is the most
    probable language, with ties going to the first, and `score` is its probability.

    The result is `und` with score 0 if the text is null or has no letters, or if the model has no
    languages. Rows are scored independently without a shuffle, so duplicates are preserved.
    Existing columns with an output name are replaced, and all others pass through. Empty input
    produces empty output.
    """

    @arrow_udf(", ".join(map(" ".join, _RESULT_TYPES.items())))
    def predict(texts: pa.Array) -> pa.Array:
        return _predict_languages(model, iter_text_slices([pa.table({"text": texts})]))

    prediction = predict(
        when(col("text").rlike(_LETTER_PATTERN), text_bytes()).otherwise(lit(b""))
    )
    # Unpack with a generator, since a downstream filter would otherwise evaluate the UDF twice.
    return docs_df.drop(*_RESULT_TYPES).select("*", inline_outer(array(prediction)))


def _sample_segments(labelled_df: DataFrame, size: int) -> pa.Table:
    """Return a sorted sample of distinct segments per language, prefiltered to limit the shuffle."""
    df = labelled_df.select(col("lang").cast("string"), "text").filter(
        col("lang").isNotNull()
    )
    lang_counts = df.groupBy("lang").count().limit(size + 1).collect()
    if len(lang_counts) > size:
        raise ValueError(
            f"a sample of {size} segments is too small for so many languages"
        )
    quota = size // max(len(lang_counts), 1)
    fractions_df = create_literal_df(
        df.sparkSession,
        "lang string, share double",
        [(lang, oversampling_fraction(quota, count)) for lang, count in lang_counts],
    )

    num_offsets = greatest(length("text") - SEGMENT_BYTES + 1, lit(1))
    segment = substring("text", pmod(F.hash("text"), num_offsets) + 1, SEGMENT_BYTES)
    rank = row_number().over(
        Window.partitionBy("lang").orderBy(hash_fraction("segment"), "segment")
    )
    sample_df = (
        df.join(broadcast(fractions_df), "lang")
        .filter(
            (hash_fraction("text") < col("share")) & col("text").rlike(_LETTER_PATTERN)
        )
        .select("lang", text_bytes())
        .select("lang", segment.alias("segment"))
        .distinct()
        .withColumn("rank", rank)
        .filter(col("rank") <= quota)
    )
    return sample_df.toArrow().sort_by([("lang", "ascending"), ("rank", "ascending")])


def _iter_segment_batches(
    texts: Sequence[bytes],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split texts into padded segments and yield batches of (source text indices, tokens)."""
    sizes = np.array([len(text) for text in texts], np.int64)
    padded = b"".join(text + bytes(-len(text) % SEGMENT_BYTES) for text in texts)
    segments = np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT_BYTES)
    text_indices, segment_indices = expand_counts(-(-sizes // SEGMENT_BYTES))
    remaining_bytes = sizes[text_indices] - segment_indices * SEGMENT_BYTES
    for start in range(0, len(text_indices), _INFERENCE_BATCH_SIZE):
        batch_slice = slice(start, start + _INFERENCE_BATCH_SIZE)
        tokens = segments[batch_slice].T.astype(np.int16, order="C")
        tokens[np.arange(SEGMENT_BYTES)[:, None] >= remaining_bytes[batch_slice]] = (
            PADDING
        )
        yield text_indices[batch_slice], tokens


def _predict_languages(
    model: LanguageModel, batches: Iterable[pa.Table]
) -> pa.StructArray:
    pooled = [model.pool(batch["text"].to_pylist()) for batch in batches]
    probabilities, byte_shares = map(np.concatenate, zip(*pooled))
    # The leading zero column maps to `und` and is the argmax only when no bytes were scored.
    scores = np.column_stack([np.zeros(len(probabilities)), probabilities])
    vector_type = pa.list_(pa.float64())
    predictions = {
        "lang_pred": pa.array([UNDETERMINED, *model.languages]).take(
            scores.argmax(axis=1)
        ),
        "score": scores.max(axis=1),
        "probabilities": pa.array(list(probabilities), vector_type),
        "byte_shares": pa.array(list(byte_shares), vector_type),
    }
    return pa.record_batch(predictions).to_struct_array()
