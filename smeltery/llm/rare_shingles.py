"""Prefix filtering for similarity joins on shingle bags (Chaudhuri, Ganti and Kaushik, 2006).

If all bags are sorted in the same order, any two similar bags share a shingle in their prefixes. This holds
for any order, and sorting rare shingles first makes the filter selective. Frequencies are estimated with a
bounded table of counters. Hash collisions overestimate them, which adds work but does not affect the result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.arrays import (
    binary_column,
    changed,
    flatten_bytes,
    flatten_lists,
    parent_indices,
    concat_ranges,
)

# These limits cap the counter table at 32 MB.
_MAX_PARTITIONS = 64
_COUNTERS_PER_PARTITION = 1 << 17

_COUNT_DTYPE = np.dtype([("counter", "<u4"), ("count", "<f4")])
_BAGS_PER_BATCH = 1024


def rare_shingles(bags: DataFrame, threshold: float) -> DataFrame:
    """Return one row per shingle ``key`` in a bag's rarest-first prefix that may also occur in another bag.

    Each row includes the bag's ``doc_id`` and ``size``, the number of shingles from the key onward
    (``left``), and an outlier score (``oddness``) that is lowest for the bag most similar to all others.
    """
    num_shingles = bags.agg(F.sum("size")).first()[0] or 0
    parts = min(1 + 8 * num_shingles // _COUNTERS_PER_PARTITION, _MAX_PARTITIONS)
    partial_counts = bags.select("bag").mapInArrow(
        partial(_count_shingles, parts), "part long, tallies binary"
    )
    counters = np.zeros((parts, _COUNTERS_PER_PARTITION), np.float32)
    for part, counts in (
        partial_counts.groupBy("part")
        .applyInArrow(_merge_counts, "part long, counts binary")
        .collect()
    ):
        counters[part] = np.frombuffer(counts, np.float32)

    select_rarest = partial(
        _select_rarest_shingles,
        bags.sparkSession.sparkContext.broadcast(counters.ravel()),
        threshold,
    )
    return bags.mapInArrow(
        select_rarest, "doc_id long, size long, oddness double, key long, left long"
    )


def _count_shingles(
    parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes, _ = flatten_lists(batch["bag"])
        counter_idx, counts = np.unique(
            hashes % (parts * _COUNTERS_PER_PARTITION), return_counts=True
        )
        part, counter_idx = np.divmod(counter_idx, _COUNTERS_PER_PARTITION)
        part_starts = np.flatnonzero(changed(part))
        partial_counts = binary_column(
            np.rec.fromarrays([counter_idx, counts], _COUNT_DTYPE),
            np.append(part_starts, len(part)),
        )
        yield pa.record_batch({"part": part[part_starts], "tallies": partial_counts})


def _merge_counts(
    part: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_COUNTERS_PER_PARTITION)
    for batch in batches:
        partial_counts = flatten_bytes(batch["tallies"])[0].view(_COUNT_DTYPE)
        counts += np.bincount(
            partial_counts["counter"], partial_counts["count"], _COUNTERS_PER_PARTITION
        )
    yield pa.record_batch(
        {"part": list(part), "counts": [counts.astype(np.float32).tobytes()]}
    )


def _select_rarest_shingles(
    counters: Broadcast, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for bags in (
        sub_batch
        for batch in batches
        for sub_batch in pa.table(batch).to_batches(_BAGS_PER_BATCH)
    ):
        hashes, offsets = flatten_lists(bags["bag"])
        bag_idx = parent_indices(offsets)
        sizes = np.diff(offsets)
        counts = counters.value[hashes % len(counters.value)]
        rarest_first = np.lexsort((hashes, counts, bag_idx))
        prefix_idx = concat_ranges(
            offsets[:-1], np.floor(sizes * (1 - threshold) + 1e-6).astype(np.int64) + 1
        )
        prefix_idx = prefix_idx[counts[rarest_first[prefix_idx]] > 1]
        prefix_bag_idx = bag_idx[prefix_idx]
        yield pa.record_batch(
            {
                "doc_id": bags["doc_id"].take(prefix_bag_idx),
                "size": sizes[prefix_bag_idx],
                "oddness": (-np.bincount(bag_idx, counts) / sizes)[prefix_bag_idx],
                "key": hashes[rarest_first[prefix_idx]],
                "left": offsets[prefix_bag_idx + 1] - prefix_idx,
            }
        )
