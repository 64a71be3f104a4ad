"""Convert texts to bags (multisets) of word shingles and compute their LSH signatures."""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from smeltery.llm.arrays import (
    GOLDEN_GAMMA,
    changed,
    combine_hashes,
    list_column,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slice_batches,
)
from smeltery.llm.bagminhash import signatures
from smeltery.llm.words import split_words

_SLICE_BYTES = 1 << 18


def compute_lsh_signatures(
    texts: DataFrame, words: int, bands: int, rows: int
) -> DataFrame:
    """Return each ``doc_id`` with its bag's ``size`` and ``digest``, and one hash per LSH band in ``bands``."""
    schema = "doc_id long, size long, digest binary, bands array<long>"
    return texts.mapInArrow(
        partial(_compute_signature_batches, words, bands, rows), schema
    )


def build_shingle_bags(texts: DataFrame, words: int) -> DataFrame:
    """Return each ``doc_id`` with its ``size`` and a ``bag`` holding a distinct hash per shingle occurrence.

    The size of a multiset intersection is then the number of hashes the two bags share.
    """
    return texts.mapInArrow(
        partial(_number, words), "doc_id long, size long, bag array<long>"
    )


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted shingle hashes. Fewer than ``width`` words, or none, yield a single shingle."""
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    starts = lengths_to_offsets(word_counts + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], word_counts)] = words.hashes()
    for doc_idx in np.flatnonzero(word_counts == 0):
        padded[starts[doc_idx]] = xxh3_64_intdigest(texts[doc_idx].as_py().encode())

    sizes = np.maximum(word_counts - width + 1, 1)
    hashes = mix64(
        combine_hashes(padded, range(width))[concat_ranges(starts[:-1], sizes)]
    )
    offsets = lengths_to_offsets(sizes)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    return hashes, offsets


def _compute_signature_batches(
    words: int, bands: int, rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        hashes, offsets = _hash_shingles(batch["text"], words)
        doc_idx = parent_indices(offsets)
        run_starts = np.flatnonzero(changed(doc_idx, hashes))
        minhashes = signatures(
            hashes[run_starts],
            np.diff(run_starts, append=len(hashes)),
            doc_idx[run_starts],
            bands * rows,
        )
        band_hashes = minhashes.reshape(-1, rows).sum(axis=1).view(np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": np.diff(offsets),
                "digest": [
                    xxh3_128_digest(hashes[start:end])
                    for start, end in pairwise(offsets.tolist())
                ],
                "bands": list_column(band_hashes, np.arange(len(batch) + 1) * bands),
            }
        )


def _number(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        hashes, offsets = _hash_shingles(batch["text"], words)
        counts = np.diff(
            np.flatnonzero(changed(parent_indices(offsets), hashes)), append=len(hashes)
        )
        occurrence_hashes = (
            hashes + concat_ranges(0, counts).view(np.uint64) * GOLDEN_GAMMA
        ).view(np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": np.diff(offsets),
                "bag": list_column(occurrence_hashes, offsets),
            }
        )
