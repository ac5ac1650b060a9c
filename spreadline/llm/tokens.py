"""Encode batches of texts with a byte-level BPE tokenizer and detect sentence boundaries."""

import json
from collections.abc import Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from spreadline.llm.batches import split_buffer, counts_to_offsets

# Per-worker cache limit. There is no eviction, since common words tend to be seen first.
_CACHE_BYTES = 32 << 20
_MAX_CACHED_WORD_LENGTH = 32
# Combining chunks copies the whole cache, so compact it only above this chunk count.
_MAX_CHUNKS = 256
_WORD_BATCH_SIZE = 512

_LETTER, _VISIBLE, _SPACE, _LINE_FEED, _PAUSE, _FULL_STOP = (
    1 << bit for bit in range(6)
)
_BYTE_CLASSES = bytes(
    _LETTER * bytes([byte]).isalpha()
    | _VISIBLE * (0x21 <= byte <= 0x7E)
    | _SPACE * (byte in b" ")
    | _LINE_FEED * (byte in b"\n")
    | _PAUSE * (byte in b",;:.!?")
    | _FULL_STOP * (byte in b".!?")
    for byte in range(256)
)


class TokenBatch(NamedTuple):
    """Concatenated token ids for a batch of texts, with the end offsets of texts and sentences."""

    ids: np.ndarray
    text_ends: np.ndarray
    sentence_ends: np.ndarray


class CachingEncoder:
    """Produces the same ids as the tokenizer in a `tokenizers` file, caching them per word.

    A byte-level tokenizer pre-tokenizes with a fixed regex and never merges across those splits.
    Texts can therefore be split at any guaranteed boundary and the pieces looked up in the cache.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        _require_byte_level(json.loads(self._definition))
        self._tokenizer = None
        self._known = pa.schema(
            {"word": pa.large_binary(), "ids": pa.large_binary()}
        ).empty_table()

    def encode(self, texts: Sequence[bytes]) -> TokenBatch:
        """Encode UTF-8 texts without adding special tokens."""
        data = b"".join(texts)
        text_starts = counts_to_offsets([len(text) for text in texts])
        boundaries, is_sentence_end = _find_safe_boundaries(data, text_starts)
        words = split_buffer(data, boundaries).dictionary_encode()
        _, offsets_buffer, ids_buffer = (
            self._look_up(words.dictionary).take(words.indices).buffers()
        )
        token_offsets = np.frombuffer(offsets_buffer, np.int64, len(boundaries)) // 4
        return TokenBatch(
            np.frombuffer(ids_buffer, "<u4", token_offsets[-1]),
            token_offsets[np.searchsorted(boundaries, text_starts[1:])],
            token_offsets[is_sentence_end],
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word as packed bytes, encoding any cache misses."""
        cached = self._known.filter(pc.is_in(self._known["word"], words))
        misses = words.filter(pc.invert(pc.is_in(words, cached["word"])))
        encoded = pa.table({"word": misses, "ids": self._encode_words(misses)})
        if self._known.nbytes < _CACHE_BYTES:
            cacheable = encoded.filter(
                pc.less_equal(pc.binary_length(misses), _MAX_CACHED_WORD_LENGTH)
            )
            self._known = pa.concat_tables([self._known, cacheable])
            if self._known["word"].num_chunks > _MAX_CHUNKS:
                self._known = self._known.combine_chunks()
        lookup = pa.concat_tables([cached, encoded])
        return lookup["ids"].take(pc.index_in(words, lookup["word"])).combine_chunks()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        ids = bytearray()
        token_counts = np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = words.slice(start, _WORD_BATCH_SIZE).to_numpy(zero_copy_only=False)
            texts = [word.decode(errors="replace") for word in batch]
            encoding = self._tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            ids += np.array(encoding.ids, "<u4").tobytes()
            token_counts[start : start + len(batch)] = np.bincount(
                encoding.word_ids, minlength=len(batch)
            )
        return split_buffer(ids, 4 * counts_to_offsets(token_counts))


def _find_safe_boundaries(
    data: bytes, text_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets of guaranteed token boundaries and a mask of sentence or line ends."""
    byte_classes = np.frombuffer(
        (b"\0" + data + b"\0\0").translate(_BYTE_CLASSES), np.uint8
    )
    prev_class = byte_classes[:-2]
    curr_class = byte_classes[1:-1]
    next_class = byte_classes[2:]

    is_boundary = (curr_class == _SPACE) & (next_class & _LETTER > 0)
    is_boundary[text_starts - 1] = False
    is_boundary |= (prev_class & _VISIBLE > 0) & (
        curr_class & (_SPACE | _LINE_FEED) > 0
    )
    is_boundary |= (prev_class & _LETTER > 0) & (curr_class & _PAUSE > 0)
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    is_sentence_end = (prev_class[boundaries] & _FULL_STOP > 0) & (
        curr_class[boundaries] == _SPACE
    )
    return boundaries, is_sentence_end | (curr_class[boundaries] == _LINE_FEED)


def _require_byte_level(definition: dict) -> None:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
    )
    for token in definition.get("added_tokens", []):
        content = token["content"].encode()
        boundaries, _ = _find_safe_boundaries(content, np.array([0, len(content)]))
        is_supported &= (
            len(boundaries) == 2
            and content == content.strip()
            and not content[:1].isalpha()
        )
        is_supported &= not (
            token.get("lstrip") or token.get("rstrip") or token.get("single_word")
        )
    if not is_supported:
        raise ValueError(
            "need a byte-level tokenizer that neither normalizes nor merges words"
        )
