"""Vectorized word tokenization for batches of texts."""

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smeltery.llm.arrays import (
    GOLDEN_GAMMA,
    runs_to_mask,
    flatten_bytes,
    uint64_windows,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    mask_to_runs,
)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_WORD_BATCH_SIZE = 8192


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of the words in ``data``, which holds the lowercased texts, each prefixed with a space."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def offsets(self) -> np.ndarray:
        """The word offset of each text, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        windows = uint64_windows(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        long_indices = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_indices] - 1) >> 3
        indices = np.repeat(long_indices, extra_chunks)
        offsets = concat_ranges(1, extra_chunks) * 8
        chunks = (
            windows[self.starts[indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[indices] - offsets, 8)]
        )
        np.add.at(
            hashes, indices, mix64(chunks + offsets.astype(np.uint64) * GOLDEN_GAMMA)
        )
        return hashes

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened bytes and offsets of the words, each prefixed with a single space."""
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        flat = self.data[runs_to_mask(self.starts - 1, self.ends, len(self.data))]
        flat[offsets[:-1]] = _SPACE
        return flat, offsets


def split_words(
    texts: pa.Array, categories: str = "LMN", inner: bytes = b""
) -> WordSpans:
    """Find runs of characters in the given major Unicode categories (by default letters, marks and numbers).

    An ASCII character in ``inner`` is also part of a word when it appears between two such characters.
    """
    lowercased = pc.utf8_lower(texts.cast(pa.string()))
    data, offsets = flatten_bytes(pc.binary_join_element_wise("", lowercased, " "))
    ascii_table = bytes(
        code < 128 and unicodedata.category(chr(code))[0] in categories
        for code in range(256)
    )
    word_mask = np.frombuffer(bytearray(data).translate(ascii_table), bool)

    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    multibyte = pa.array(
        uint64_windows(data)[lead_offsets] & _LOW_BYTE_MASKS[widths]
    ).dictionary_encode()
    characters = [
        code.to_bytes(4, "little").decode()[0]
        for code in multibyte.dictionary.to_pylist()
    ]
    in_categories = np.array(
        [unicodedata.category(char)[0] in categories for char in characters], bool
    )
    is_word_char = in_categories[multibyte.indices.to_numpy()]
    word_mask[concat_ranges(lead_offsets[is_word_char], widths[is_word_char])] = True

    for byte in inner:
        word_mask[1:-1] |= (data[1:-1] == byte) & word_mask[:-2] & word_mask[2:]
    starts, ends = mask_to_runs(word_mask)
    return WordSpans(data, offsets, starts.copy(), ends.copy())


class WordCache:
    """A memory-bounded cache for a function that maps words to bytes.

    Frequent words tend to appear early, so the newest entries are evicted when the cache is full.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], capacity: int = 24 << 20
    ):
        self._compute = compute
        self._capacity = capacity
        self._known = pa.schema(
            {"word": pa.binary(), "result": pa.binary()}
        ).empty_table()

    def results(self, words: pa.Array) -> pa.ChunkedArray:
        """Return the result for each word, computing any cache misses. ``words`` must be distinct."""
        match_indices = pc.index_in(self._known["word"], words)
        cached = self._known["result"].filter(match_indices.is_valid())
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        misses = words.take(miss_indices)
        computed = [
            self._compute(misses[i : i + _WORD_BATCH_SIZE])
            for i in range(0, len(misses), _WORD_BATCH_SIZE)
        ]

        new_entries = pa.table(
            {"word": misses, "result": pa.chunked_array(computed, pa.binary())}
        ).combine_chunks()
        self._known = (
            pa.concat_tables([self._known, new_entries]) if len(misses) else self._known
        )
        while self._known.nbytes > self._capacity:
            self._known = self._known[: len(self._known) * 3 // 4]
        combined = pa.chunked_array([*cached.chunks, *computed], pa.binary())
        return combined.take(np.argsort(np.concatenate([hit_indices, miss_indices])))
