"""Passage-level deduplication using content-defined chunking.

A rolling gear hash is computed over each text, and chunk boundaries are placed at its local minima. Boundaries
depend only on nearby bytes, so an insertion affects only nearby boundaries and a copied passage produces the
same chunks at any offset. Local minima (Bjørner, Blass and Gurevich, 2010) are more evenly spaced than
bitmask matches, so a short passage is more likely to contain a complete chunk.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from xxhash import xxh3_128_digest

from smeltery.llm.arrays import (
    changed,
    flatten_bytes,
    mix64,
    parent_indices_at,
    concat_ranges,
    slice_batches,
    sliding_min,
)
from smeltery.llm.documents import select_text_bytes
from smeltery.llm.spans import remove_byte_spans
from smeltery.llm.workspace import Workspace, stored
from smeltery.operators.joins import broadcast_if_small, lookup_join

# Also the rolling window size: a byte is shifted out of the hash after this many steps.
_HASH_BITS = 16
_GEAR_TABLE = mix64(np.arange(256, dtype=np.uint64)).astype(np.uint16)
_NO_CUT_HASH = np.iinfo(np.uint16).max

# Text with no local minimum, such as a single repeated byte, is split at this multiple of the target chunk size.
_MAX_CHUNK_FACTOR = 8

_SLICE_BYTES = 1 << 19
_DIGEST_COLUMNS = ["digest_high", "digest_low"]


def remove_repeated_chunks(
    docs: DataFrame, chunk_bytes: int = 48, min_bytes: int = 64
) -> DataFrame:
    """Remove the duplicate passages found by ``repeated_chunk_spans``.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, removed ``spans`` and remaining ``text``.
    """
    deduped = remove_byte_spans(
        docs, broadcast_if_small(repeated_chunk_spans(docs, chunk_bytes, min_bytes))
    )
    return deduped.withColumn("text", col("kept").cast("string")).drop("kept")


def repeated_chunk_spans(
    docs: DataFrame, chunk_bytes: int = 48, min_bytes: int = 64
) -> DataFrame:
    """Return character-aligned byte spans of consecutive chunks that also occur in documents with lower ids.

    Spans shorter than ``min_bytes`` are treated as common phrases and ignored. Duplicates within a single
    document are also ignored. Null and empty texts have no chunks. Among identical texts, the one with the
    lowest id is preserved. Null and duplicate ids are handled by ``deduplicate_by_key``.
    """
    with Workspace() as workspace:
        chunks_df = workspace.store(chunks(docs, chunk_bytes), "chunks")
        id_ranges = chunks_df.groupBy(_DIGEST_COLUMNS).agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        )
        duplicates = lookup_join(
            chunks_df, id_ranges.filter("first < last"), _DIGEST_COLUMNS, "inner"
        ).filter("doc_id > first")

        # Gaps and islands: end offset minus cumulative duplicate bytes is constant across consecutive chunks.
        end = col("start") + col("size")
        run_id = end - F.sum("size").over(Window.partitionBy("doc_id").orderBy("start"))
        runs = duplicates.withColumn("run", run_id).groupBy("doc_id", "run")
        spans = runs.agg(
            F.min("start").cast("long").alias("start"),
            F.max(end).cast("long").alias("end"),
        )
        return stored(
            spans.filter(col("end") - col("start") >= min_bytes).drop("run"), "spans"
        )


def chunks(docs: DataFrame, chunk_bytes: int = 48) -> DataFrame:
    """Split texts into chunks of about ``chunk_bytes``, with ``doc_id``, ``start``, ``size`` and a 128-bit digest."""
    if chunk_bytes < 8:
        raise ValueError(f"chunks must be at least 8 bytes long, got {chunk_bytes}")
    schema = "doc_id long, start int, size int, digest_high long, digest_low long"
    return select_text_bytes(docs).mapInArrow(
        partial(_hash_chunks, chunk_bytes), schema
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at each byte, doubling the window size on each pass."""
    hashes, window_size = _GEAR_TABLE.take(data), 1
    while window_size < _HASH_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return chunk offsets for concatenated texts. Each text is chunked independently of its neighbours."""
    radius = chunk_bytes // 2
    hashes = gear_hashes(data)
    is_continuation_byte = data >> 6 == 0b10
    hashes[:-1][is_continuation_byte[1:]] = _NO_CUT_HASH
    window_min = sliding_min(hashes, radius)
    is_local_min = hashes[radius:-radius] < np.minimum(
        window_min[: -radius - 1], window_min[radius + 1 :]
    )
    cut_points = np.flatnonzero(is_local_min) + radius + 1
    doc_idx = parent_indices_at(offsets, cut_points)
    cut_points = cut_points[
        (cut_points >= offsets[doc_idx] + radius + _HASH_BITS)
        & (cut_points + radius < offsets[doc_idx + 1])
    ]

    boundaries = np.sort(np.concatenate([offsets, cut_points]))
    max_chunk_bytes = _MAX_CHUNK_FACTOR * chunk_bytes
    num_forced_cuts = np.maximum(np.diff(boundaries) - 1, 0) // max_chunk_bytes
    forced_cuts = (
        np.repeat(boundaries[:-1], num_forced_cuts)
        + concat_ranges(1, num_forced_cuts) * max_chunk_bytes
    )
    for _ in range(3):
        forced_cuts -= is_continuation_byte[forced_cuts]
    boundaries = np.sort(np.concatenate([boundaries, forced_cuts]))
    return boundaries[changed(boundaries)]


def _hash_chunks(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        boundaries, raw_bytes = (
            find_chunk_boundaries(data, offsets, chunk_bytes),
            data.tobytes(),
        )
        digests = b"".join(
            [
                xxh3_128_digest(raw_bytes[start:end])
                for start, end in pairwise(boundaries.tolist())
            ]
        )
        digest_halves = np.frombuffer(digests, "<i8")
        doc_idx = parent_indices_at(offsets, boundaries[:-1])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": (boundaries[:-1] - offsets[doc_idx]).astype(np.int32),
                "size": np.diff(boundaries).astype(np.int32),
                "digest_high": digest_halves[::2],
                "digest_low": digest_halves[1::2],
            }
        )
