"""Remove byte spans from texts.

A spans DataFrame has ``doc_id`` and the UTF-8 byte offsets ``start`` and ``end`` (exclusive). Spans may overlap.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, collect_list, flatten, sort_array, struct

from smeltery.functions.rows import quoted
from smeltery.llm.arrays import (
    binary_column,
    runs_to_mask,
    flatten_bytes,
    flatten_lists,
    list_column,
    lengths_to_offsets,
    parent_indices,
    slice_batches,
)
from smeltery.llm.documents import select_text_bytes, deduplicate_by_key

_SLICE_BYTES = 4 << 20
_REPORT_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start long, end long>>, kept binary"


def remove_byte_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the spans; return ``doc_id``, ``n_bytes``, ``n_removed``, merged ``spans`` and ``kept`` bytes."""
    return (
        select_text_bytes(docs)
        .join(_group_spans_by_document(spans), "doc_id", "left")
        .mapInArrow(_build_removal_report, _REPORT_SCHEMA)
    )


def remove_text_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the characters fully covered by the spans from ``text``, preserving all other columns.

    A null text stays null, and a fully removed text becomes an empty string.
    """
    other_columns = [name for name in docs.columns if name != "text"]
    unique_docs = deduplicate_by_key(docs).select(
        "doc_id", "text", struct(*quoted(other_columns)).alias("others")
    )
    cleaned = unique_docs.join(
        _group_spans_by_document(spans), "doc_id", "left"
    ).mapInArrow(_remove_covered_characters, unique_docs.schema)
    return cleaned.select("others.*", "text").select(quoted(docs.columns))


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    bounds = flatten(sort_array(collect_list(array("start", "end"))))
    return spans.groupBy("doc_id").agg(bounds.alias("edges"))


def _build_removal_report(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        doc_idx, starts, ends = _merge_spans(batch["edges"], offsets)
        kept_bytes, removed_counts = _delete_byte_ranges(data, offsets, starts, ends)
        spans = pa.StructArray.from_arrays(
            [starts - offsets[doc_idx], ends - offsets[doc_idx]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "n_removed": removed_counts,
                "spans": list_column(spans, np.searchsorted(starts, offsets)),
                "kept": kept_bytes,
            }
        )


def _remove_covered_characters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        _, starts, ends = _merge_spans(batch["edges"], offsets)
        is_continuation_byte = np.append(data >> 6 == 0b10, False)
        for _ in range(3):
            starts = starts + is_continuation_byte[starts]
            ends = ends - is_continuation_byte[ends]
        kept_bytes, _ = _delete_byte_ranges(
            data, offsets, starts[starts < ends], ends[starts < ends]
        )
        text = pc.if_else(batch["text"].is_valid(), kept_bytes.view(pa.string()), None)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": text, "others": batch["others"]}
        )


def _merge_spans(
    bounds: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge each document's sorted spans that overlap or are adjacent. Returned offsets are batch-relative."""
    flat_bounds, list_offsets = flatten_lists(bounds.fill_null([]))
    doc_idx = parent_indices(list_offsets // 2)
    starts = flat_bounds[::2] + offsets[doc_idx]
    ends = np.maximum.accumulate(flat_bounds[1::2] + offsets[doc_idx])
    is_new_span = np.ones(len(doc_idx), bool)
    is_new_span[1:] = (doc_idx[1:] != doc_idx[:-1]) | (starts[1:] > ends[:-1])
    return doc_idx[is_new_span], starts[is_new_span], ends[np.roll(is_new_span, -1)]


def _delete_byte_ranges(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    cumulative_removed = lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, offsets)
    ]
    return binary_column(
        data[~runs_to_mask(starts, ends, len(data))], offsets - cumulative_removed
    ), np.diff(cumulative_removed)
