"""Split batches of texts into words and hash them, without allocating an object per word."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from spreadline.llm.batches import counts_to_offsets, expand_counts

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# The constants of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_BIT_MIX_STEPS = (
    (30, np.uint64(0xBF58476D1CE4E5B9)),
    (27, np.uint64(0x94D049BB133111EB)),
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordBatch(NamedTuple):
    """The words of a batch of texts, indexed consecutively across the batch.

    `data` holds the newline-delimited texts, and `start` and `end` are each word's byte offsets.
    `first` holds the index of each text's first word, followed by the total word count.
    """

    data: bytes
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.first)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.first, word_indices, side="right") - 1

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words joined and surrounded by single spaces, and the offset of each space."""
        buffer = np.frombuffer(self.data, np.uint8).copy()
        buffer[self.start - 1] = ord(" ")
        mask_toggles = np.zeros(len(buffer), bool)
        mask_toggles[self.start - 1] = True
        mask_toggles[self.end] ^= True
        joined = buffer[np.logical_xor.accumulate(mask_toggles)]
        return joined.tobytes() + b" ", counts_to_offsets(self.end - self.start + 1)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word over all of its bytes, in 8-byte chunks."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.end - self.start
        word_hashes = mix_bits(
            chunks[self.start] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        word_hashes += lengths.view(np.uint64) * GOLDEN_RATIO

        long_words = np.flatnonzero(lengths > 8)
        parent_idx, chunk_idx = expand_counts((lengths[long_words] - 1) // 8)
        word_idx = long_words[parent_idx]
        offsets = 8 * (chunk_idx + 1)
        tail = (
            chunks[self.start[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(
            word_hashes,
            word_idx,
            mix_bits(tail + offsets.view(np.uint64) * GOLDEN_RATIO),
        )
        return word_hashes


def split_words(
    texts: Sequence[bytes], separators: bytes = WHITE_SPACE, *, lower: bool = False
) -> WordBatch:
    """Split texts on runs of `separators`, which must include newline. `lower` is ASCII-only."""
    # Pad with trailing newlines so that the last word can be read in 8-byte chunks.
    data = b"\n".join([b"", *texts, b"\n" * 7])
    data = data.lower() if lower else data
    translation_table = np.ones(256, np.uint8)
    translation_table[list(separators)] = 0
    in_word = np.frombuffer(data.translate(translation_table.tobytes()), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    start = boundaries[::2] + 1
    end = boundaries[1::2] + 1
    text_starts = counts_to_offsets([len(text) + 1 for text in texts])
    return WordBatch(data, start, end, np.searchsorted(start, text_starts))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values in place."""
    for shift, multiplier in _BIT_MIX_STEPS:
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def sliding_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of hashes by combining its two (possibly overlapping) halves."""
    if window_size == 1:
        return hashes
    shift = window_size // 2
    half_hashes = sliding_hashes(hashes, window_size - shift)
    return mix_bits(
        half_hashes[:-shift] * GOLDEN_RATIO
        + half_hashes[shift:]
        + np.uint64(window_size)
    )


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of `window_size` values."""
    if window_size == 1:
        return values
    shift = window_size // 2
    half_minima = sliding_minimum(values, window_size - shift)
    return np.minimum(half_minima[:-shift], half_minima[shift:])
