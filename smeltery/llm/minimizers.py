"""Find candidate duplicate text and partition it so that all occurrences are co-located.

A *window* is any substring of ``length`` bytes in a document. Its *minimizer* is the minimum hash of its
substrings of about half that length. Equal windows have equal minimizers, and adjacent windows usually
share one, so a corpus has about fourteen times fewer minimizers than bytes. A window can occur in two
documents only if its minimizer does, so all other windows can be pruned without false negatives.

Each shared minimizer is assigned a partition key, ``home``: the minimum label among its occurrences. The
minimizers of a copied passage have the same labels, so it is shuffled as one *segment*, not per window.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm import arrays
from smeltery.llm.arrays import (
    binary_column,
    changed,
    flatten_bytes,
    flatten_lists,
    mix64,
)
from smeltery.llm.workspace import Workspace

# Minimizers are deduplicated per block, which limits skew from those that occur in most documents.
BLOCK_BYTES = 4 << 20

# Bytes of input text per hash bucket. The minimizers in a bucket are compared together.
BUCKET_BYTES = 8 << 20

# Windows are hashed in chunks that fit in the CPU cache. The chunk size also bounds the segment length.
_STEP = 1 << 15

# A long document gets a new label at this interval, to spread its copies across partitions.
_LABEL_BYTES = 1 << 13

_BLOCKS = (
    "block long, doc_ids array<long>, offsets array<long>, size long, packed binary"
)
_ANSWER = np.dtype([("name", "<u8"), ("home", "<u4")])


class _MinimizerRuns(NamedTuple):
    """Runs of consecutive windows in a block that have the same document and minimizer."""

    data: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    doc_ids: np.ndarray
    places_in_doc: np.ndarray
    names: np.ndarray


def find_shared_segments(
    texts: DataFrame, length: int, seed_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return the ``home``, ``doc_id``, ``start``, ``size`` and bytes (``text``) of each candidate segment.

    Every occurrence of a window shared by two documents lies in exactly one segment, and all those
    segments have the same ``home``. Minimizers hash ``seed_bytes`` bytes, which must be a multiple of eight.
    """
    blocks = workspace.store(texts.mapInArrow(_pack_blocks, _BLOCKS), "blocks")
    buckets = 1 + (blocks.agg(F.sum("size")).first()[0] or 0) // BUCKET_BYTES
    runs_of = partial(
        _find_minimizer_runs, length=length, seed_bytes=seed_bytes, buckets=buckets
    )
    minimizers = blocks.mapInArrow(
        partial(_emit_minimizers, runs_of), "bucket long, block long, entries binary"
    )
    assignments = minimizers.groupBy("bucket").applyInArrow(
        _assign_home_partitions, "asker long, answers binary"
    )
    return (
        blocks.groupBy("block")
        .cogroup(assignments.groupBy("asker"))
        .applyInArrow(
            lambda block, block_assignments: _extract_segments(
                runs_of(block), block_assignments, length
            ),
            "home long, doc_id long, start long, size long, text binary",
        )
    )


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in arrays.slice_batches(batches, BLOCK_BYTES):
        ids, (data, offsets) = batch["doc_id"].to_numpy(), flatten_bytes(batch["text"])
        compressed = zstandard.compress(data, 1)
        yield pa.record_batch(
            dict(
                block=ids[:1],
                doc_ids=[ids],
                offsets=[offsets],
                size=[len(data)],
                packed=[compressed],
            )
        )


def _find_minimizer_runs(
    block: pa.RecordBatch | pa.Table, length: int, seed_bytes: int, buckets: int
) -> _MinimizerRuns:
    """Find a block's minimizer runs. A minimizer's key is its bucket id followed by 32 more hash bits."""
    data = np.frombuffer(zstandard.decompress(block["packed"][0].as_py()), np.uint8)
    ids = flatten_lists(block["doc_ids"])[0]
    offsets = flatten_lists(block["offsets"])[0]
    is_doc_start = np.zeros(len(data) + 1, bool)
    is_doc_start[offsets] = True
    chunk_runs = [(np.empty(0, np.int64), np.empty(0, np.uint64))]
    for base in range(0, len(data) - length + 1, _STEP):
        ngram_hashes = (
            arrays.uint64_windows(data[base : base + _STEP + length - 1])[:-7]
            * arrays.GOLDEN_GAMMA
        )
        ngram_hashes ^= ngram_hashes >> 29
        minima = arrays.sliding_min(
            arrays.combine_hashes(ngram_hashes, range(0, seed_bytes, 8)),
            length - seed_bytes + 1,
        )
        positions = np.flatnonzero(
            changed(minima) | is_doc_start[base : base + len(minima)]
        )
        chunk_runs.append((base + positions, minima[positions]))
    starts, hashes = map(np.concatenate, zip(*chunk_runs))

    doc_idx = arrays.parent_indices(np.searchsorted(starts, offsets))
    stops = np.minimum(
        np.append(starts, len(data))[1:], offsets[doc_idx + 1] - length + 1
    )
    valid = np.flatnonzero(starts < stops)
    starts = starts[valid]
    doc_idx = doc_idx[valid]
    hashes = mix64(hashes[valid])
    keys = (hashes >> 32) % buckets << 32 | hashes & 0xFFFFFFFF
    return _MinimizerRuns(
        data, starts, stops[valid], ids[doc_idx], starts - offsets[doc_idx], keys
    )


def _emit_minimizers(
    runs_of: Callable[..., _MinimizerRuns], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each block's distinct minimizers as 32 hash bits, a 31-bit minimum label and a multi-document flag."""
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        runs = runs_of(block)
        order = np.argsort(runs.names)
        keys, ids = runs.names[order], runs.doc_ids[order]
        sections = runs.places_in_doc[order] // _LABEL_BYTES
        labels = mix64(mix64(ids.view(np.uint64)) + sections.view(np.uint64)) >> 33
        key_starts = np.flatnonzero(changed(keys))
        is_shared = np.minimum.reduceat(ids, key_starts) != np.maximum.reduceat(
            ids, key_starts
        )
        entries = (
            keys[key_starts] << 32
            | np.minimum.reduceat(labels, key_starts) << 1
            | is_shared
        )

        bucket = (keys[key_starts] >> 32).view(np.int64)
        bucket_starts = np.flatnonzero(changed(bucket))
        yield pa.record_batch(
            {
                "bucket": bucket[bucket_starts],
                "block": pa.repeat(block["block"][0], len(bucket_starts)),
                "entries": binary_column(
                    entries, np.append(bucket_starts, len(entries))
                ),
            }
        )


def _assign_home_partitions(reports: pa.Table) -> pa.Table:
    """Return the keys and home partitions of one bucket's shared minimizers, grouped by block."""
    packed, offsets = flatten_bytes(reports["entries"])
    entries = packed.view(np.uint64)
    order = np.argsort(entries)
    sorted_entries = entries[order]
    is_key_start = changed(sorted_entries >> 32)
    shared = np.flatnonzero(
        ~(is_key_start & np.roll(is_key_start, -1)) | (sorted_entries & 1 == 1)
    )
    min_entries = sorted_entries[
        np.maximum.accumulate(np.where(is_key_start[shared], shared, 0))
    ]

    input_order = np.argsort(order[shared])
    assignments = np.empty(len(shared), _ANSWER)
    assignments["name"] = (
        reports["bucket"][0].as_py() << 32 | min_entries[input_order] >> 32
    )
    assignments["home"] = (min_entries[input_order] & 0xFFFFFFFF) >> 1
    block_offsets = np.searchsorted(order[shared][input_order], offsets // 8)
    block_assignments = pa.table(
        {
            "asker": reports["block"],
            "answers": binary_column(assignments, block_offsets),
        }
    )
    return block_assignments.filter(np.diff(block_offsets) > 0)


def _extract_segments(
    runs: _MinimizerRuns, block_assignments: pa.Table, length: int
) -> pa.Table:
    assignments = flatten_bytes(block_assignments["answers"])[0].view(_ANSWER)
    assignment_idx = (
        pc.index_in(runs.names, pa.array(assignments["name"].copy()))
        .fill_null(-1)
        .to_numpy()
    )
    shared = np.flatnonzero(assignment_idx >= 0)
    partition_keys = assignments["home"][assignment_idx[shared]].astype(np.int64)

    gaps_before = shared - np.arange(len(shared))
    is_segment_start = changed(
        partition_keys, gaps_before, runs.doc_ids[shared], runs.starts[shared] // _STEP
    )
    first_run = shared[is_segment_start]
    last_run = shared[np.roll(is_segment_start, -1)]
    sizes = runs.stops[last_run] - runs.starts[first_run] + length - 1
    raw = runs.data.tobytes()
    texts = [
        raw[start : start + size]
        for start, size in zip(runs.starts[first_run].tolist(), sizes.tolist())
    ]
    return pa.table(
        {
            "home": partition_keys[is_segment_start],
            "doc_id": runs.doc_ids[first_run],
            "start": runs.places_in_doc[first_run],
            "size": sizes,
            "text": pa.array(texts, pa.binary()),
        }
    )
