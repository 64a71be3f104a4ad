"""Exact substring deduplication using suffix arrays.

A single suffix array over the corpus would require a global sort of every byte. Equal substrings only need
to be co-located, so candidate segments are partitioned into shards (see ``minimizers``), each with its own
suffix array. Within a shard, suffixes that start with the same substring are adjacent and share a long prefix.

A passage that occurs in very many documents would overflow its shard, so it is salted across several. Each
of these shards resolves all occurrences except those in its own earliest document, which it emits as
unresolved pieces. These consist mostly of the passage's varying context, so a second pass separates them
using minimizers of nearly the full match length. A final aggregation resolves the few substrings that still
overflow a shard.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from smeltery.llm.arrays import (
    binary_column,
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mask_to_runs,
)
from smeltery.llm.documents import select_text_bytes
from smeltery.llm.minimizers import find_shared_segments
from smeltery.llm.spans import remove_byte_spans
from smeltery.llm.suffix_sort import build_lcp_array, build_suffix_array
from smeltery.llm.workspace import Workspace, stored
from smeltery.operators.joins import lookup_join

# Target shard size, and the most that one ``home`` key adds to a shard. Sorting needs about 70x this in memory.
SHARD_BYTES = 1 << 19


def remove_repeated_substrings(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs in a document with a smaller id.

    Returns the same columns as ``spans.remove_byte_spans``. The kept bytes may contain partial characters;
    for valid UTF-8, pass the result of ``find_repeated_spans`` to ``spans.remove_text_spans``.
    """
    return remove_byte_spans(docs, find_repeated_spans(docs, length))


def find_repeated_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """Return spans covering exactly the substrings of ``length`` UTF-8 bytes seen in a document with a smaller id.

    Substrings never cross document boundaries, and repeats within a document are ignored. Texts that are
    null, empty or shorter than ``length`` have no spans. Among identical texts, the one with the smallest id
    is kept. Null and duplicate document ids are handled according to the package conventions.
    """
    if length < 16:
        raise ValueError(f"repeats must be at least 16 bytes long, got {length}")
    with Workspace() as workspace:
        with Workspace() as routing_workspace:
            segments = find_shared_segments(
                select_text_bytes(docs), length, length // 16 * 8, routing_workspace
            )
            segments = workspace.store(segments, "stretches")
        spans, pieces = _search_segments(segments, length, workspace)
        if not pieces.isEmpty():
            second_pass_spans, pieces = _search_segments(
                _reroute_pieces(pieces, length, workspace), length, workspace
            )
            spans = spans.unionByName(second_pass_spans).unionByName(
                _find_cross_shard_repeats(pieces, length)
            )
        return stored(spans, "spans")


def _search_segments(
    segments: DataFrame, length: int, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the confirmed duplicate spans and the unresolved (``unsettled``) pieces, each with a unique id."""
    shards = _assign_shards(segments).groupBy("shard")
    results = shards.applyInArrow(
        lambda shard: _search_shard(shard, length),
        "doc_id long, start long, end long, unsettled binary",
    )
    results = workspace.store(
        results.withColumn("piece", monotonically_increasing_id()), "repeats"
    )
    is_resolved = isnull("unsettled")
    return results.filter(is_resolved).select("doc_id", "start", "end"), results.filter(
        ~is_resolved
    )


def _reroute_pieces(pieces: DataFrame, length: int, workspace: Workspace) -> DataFrame:
    """Find the segments that two pieces may share and map them back to document offsets."""
    texts = pieces.selectExpr("piece AS doc_id", "unsettled AS text")
    with Workspace() as routing_workspace:
        segments = find_shared_segments(
            texts, length, length // 8 * 8, routing_workspace
        )
        segments = segments.withColumnsRenamed({"doc_id": "piece", "start": "offset"})
        doc_segments = lookup_join(
            segments, pieces.select("piece", "doc_id", "start"), "piece", "inner"
        )
        doc_segments = doc_segments.selectExpr(
            "home", "doc_id", "start + offset AS start", "size", "text"
        )
        return workspace.store(doc_segments, "stretches")


def _assign_shards(segments: DataFrame) -> DataFrame:
    num_shards = 1 + (segments.agg(F.sum("size")).first()[0] or 0) // SHARD_BYTES
    parts_per_key = segments.groupBy("home").agg(
        ceil(F.sum("size") / SHARD_BYTES).alias("parts")
    )
    skewed_keys = parts_per_key.filter("parts > 1")
    salt = pmod(xxhash64("doc_id", "start"), "parts")
    return lookup_join(segments, skewed_keys, "home").select(
        pmod(xxhash64("home", salt), lit(num_shards)).alias("shard"),
        isnotnull("parts").alias("spread"),
        "doc_id",
        "start",
        "text",
    )


def _search_shard(shard: pa.Table, length: int) -> pa.Table:
    """Return a shard's duplicate spans, plus the pieces that may have an earlier occurrence in another shard."""
    data, offsets = flatten_bytes(shard["text"])
    segment_idx = parent_indices(offsets)
    is_full_length = np.arange(length, len(data) + length) <= offsets[1:][segment_idx]
    doc_ids = shard["doc_id"].to_numpy()[segment_idx]

    suffix_array = build_suffix_array(data, length)
    group_starts = np.flatnonzero(build_lcp_array(data, suffix_array, length) < length)
    suffix_doc_ids = np.where(is_full_length, doc_ids, np.iinfo(np.int64).max)[
        suffix_array
    ]
    min_doc_ids = np.repeat(
        np.minimum.reduceat(suffix_doc_ids, group_starts),
        np.diff(group_starts, append=len(data)),
    )
    is_duplicate = np.empty(len(data), bool)
    is_duplicate[suffix_array] = suffix_doc_ids > min_doc_ids

    def build_spans(
        starts: np.ndarray, ends: np.ndarray, unresolved_text: pa.Array
    ) -> pa.Table:
        shift = (shard["start"].to_numpy() - offsets[:-1])[segment_idx[starts]]
        return pa.table(
            dict(
                doc_id=doc_ids[starts],
                start=starts + shift,
                end=ends + shift,
                unsettled=unresolved_text,
            )
        )

    starts, stops = mask_to_runs(is_full_length & is_duplicate)
    piece_starts, piece_stops = mask_to_runs(
        is_full_length & ~is_duplicate & shard["spread"].to_numpy()[segment_idx]
    )
    sizes = piece_stops - piece_starts + length - 1
    return pa.concat_tables(
        [
            build_spans(starts, stops + length - 1, pa.nulls(len(starts), pa.binary())),
            build_spans(
                piece_starts,
                piece_starts + sizes,
                binary_column(
                    data[concat_ranges(piece_starts, sizes)], lengths_to_offsets(sizes)
                ),
            ),
        ]
    )


def _find_cross_shard_repeats(pieces: DataFrame, length: int) -> DataFrame:
    substrings = f"transform(sequence(1, int(end - start) - {length - 1}), i -> substr(unsettled, i, {length}))"
    substrings = pieces.selectExpr(
        "doc_id", "start", f"posexplode({substrings}) AS (offset, unsettled)"
    )
    substrings = substrings.withColumn("start", expr("start + offset")).withColumn(
        "end", col("start") + length
    )
    doc_id_ranges = substrings.groupBy("unsettled").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicates = lookup_join(
        substrings, doc_id_ranges.filter("first < last"), "unsettled", "inner"
    ).filter("doc_id > first")
    return duplicates.select("doc_id", "start", "end")
