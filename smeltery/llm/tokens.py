"""Token encoding with a ``tokenizers`` file, using a cache to encode each distinct word once.

Pre-tokenization splits text on a pattern before merging bytes, so most tokenizers encode a word the same
way in any context. Caching per word is about ten times faster than encoding whole texts.
"""

import os
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from smeltery.llm.arrays import binary_column, flatten_bytes
from smeltery.llm.words import WordCache

# The second-to-last byte in the UTF-8 encoding of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

# Per-word encoding is enabled only if it matches whole-text encoding on this text, which covers every boundary type.
_PROBE_TEXT = "It's 12 345, e.g. the end...\nOf  a line,\n\n in 'so' far as é \N{NO-BREAK SPACE} ß.\n\t日本 語 (x). "


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer file so that executors don't need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, with no truncation or padding."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode_each)
        self.greatest_id: int = max(self._tokenizer.get_vocab().values())
        probe = flatten_bytes(pa.array([_PROBE_TEXT]))
        self.by_word = np.array_equal(
            self._encode(*probe, True)[0], self._encode(*probe, False)[0]
        )

    def documents(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened uint32 token ids and per-text offsets, appending ``eos_id`` to each text."""
        ids, offsets = self._encode(*flatten_bytes(texts), self.by_word)
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _encode(
        self, data: np.ndarray, offsets: np.ndarray, by_word: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        is_boundary = (
            _find_word_boundaries(data) if by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_column(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._cache.results(words.dictionary).take(words.indices)
        )
        return (
            ids.view(np.uint32),
            id_offsets[np.searchsorted(word_offsets, offsets)] // 4,
        )

    def _encode_each(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([array("I", encoding.ids).tobytes() for encoding in encodings])


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this Python worker's shared encoder, so that its word cache is reused across tasks."""
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark boundaries between a visible character and a space or newline, or a letter and a period or comma."""
    is_boundary = np.zeros(len(data) + 1, bool)
    prev_byte = data[:-2]
    curr_byte = data[1:-1]
    next_byte = data[2:]
    is_visible = curr_byte > ord(" ")
    for byte in _WIDE_SPACE_BYTES:
        is_visible &= prev_byte != byte
    is_letter = (curr_byte | 0x20) - ord("a") < 26
    is_space = (next_byte == ord(" ")) | (next_byte == ord("\n"))
    is_punct = (next_byte == ord(".")) | (next_byte == ord(","))
    is_boundary[2:-1] = is_visible & is_space | is_letter & is_punct
    return is_boundary
