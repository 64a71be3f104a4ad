"""Pack documents into training sequences using shortest-pack-first histogram packing (Krell et al., 2021).

Pieces of equal length are interchangeable, so packing is solved on the length histogram, whose size is
bounded by the sequence length regardless of corpus size. The solution is a few thousand patterns with their
counts. A piece's rank among pieces of the same length determines its pattern and its sequence.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    repeat,
    sort_array,
    struct,
    unhex,
)

from smeltery.llm.arrays import binary_column, concat_ranges, slice_batches
from smeltery.llm.documents import select_texts
from smeltery.llm.tokens import broadcast_tokenizer, encoder_for
from smeltery.llm.workspace import stored
from smeltery.operators.ranking import rank_within

# The (piece length, piece count) pairs that make up a sequence, longest first.
Pattern = tuple[tuple[int, int], ...]

_SLICE_BYTES = 2 << 20
_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "last_rank",
    "first_sequence",
    "per_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int = 2048
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and assign each piece a sequence and an offset.

    Only documents longer than ``max_length`` are split, into full sequences plus a remainder. Returns one
    row per piece: ``doc_id``, ``start`` within the document, ``length``, the document's ``doc_tokens``,
    zero-based ``sequence_id``, ``offset`` within the sequence, ``ids`` as little-endian uint32, and
    ``ids_crc32``.

    A null or empty text encodes to just ``end_id``. Pieces of equal length are assigned in ``doc_id`` order.
    Null and duplicate document ids are handled according to the package conventions.
    """
    if max_length < 1:
        raise ValueError(f"sequences must hold at least one id, got {max_length}")
    spark = docs.sparkSession
    tokenize = partial(
        _tokenize_and_split,
        broadcast_tokenizer(spark, tokenizer_path),
        end_id,
        max_length,
    )
    pieces = select_texts(docs).mapInArrow(tokenize, _PIECES_SCHEMA)
    pieces = stored(pieces.withColumn("ids_crc32", crc32("ids")), "pieces")

    # Both fit on the driver: at most max_length histogram rows, and at most three patterns per length.
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = spark.createDataFrame(
        _build_slot_table(shortest_pack_first(histogram, max_length))
    )

    ranked = rank_within(
        pieces.select("doc_id", "start", "length"), "length", ["doc_id", "start"]
    )
    assignments = (
        ranked.join(broadcast(slots), "length")
        .filter("rank BETWEEN first_rank AND last_rank")
        .selectExpr(
            "doc_id",
            "start",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )
    return pieces.join(assignments, ["doc_id", "start"])


def assemble_sequences(
    pieces: DataFrame, pad_id: int, max_length: int = 2048
) -> DataFrame:
    """Return each ``sequence_id`` with its ``ids`` padded to ``max_length``, ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("filled")
    )
    pad_length = (max_length - col("filled")).cast("int")
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id",
        concat(ids, padding).alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def shortest_pack_first(
    histogram: Mapping[int, int], max_length: int
) -> list[tuple[Pattern, int]]:
    """Return ``(pattern, sequence count)`` pairs that pack every piece in the histogram.

    Pieces are packed longest first into the shortest existing sequences. New sequences are created only
    when no existing one has room, and take as many pieces of the current length as fit.
    """
    packs: list[tuple[int, Pattern, int]] = []

    def extend_pack(
        pack_length: int,
        pattern: Pattern,
        num_sequences: int,
        length: int,
        num_pieces: int,
    ) -> None:
        if num_sequences and num_pieces:
            num_existing = pattern[-1][1] if pattern and pattern[-1][0] == length else 0
            new_pattern = (
                *(pattern[:-1] if num_existing else pattern),
                (length, num_existing + num_pieces),
            )
            heapq.heappush(
                packs, (pack_length + length * num_pieces, new_pattern, num_sequences)
            )

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0][0] + length <= max_length:
            pack_length, pattern, num_sequences = heapq.heappop(packs)
            num_assigned = min(num_sequences, remaining)
            if num_assigned < num_sequences:
                heapq.heappush(
                    packs, (pack_length, pattern, num_sequences - num_assigned)
                )
            extend_pack(pack_length, pattern, num_assigned, length, 1)
            remaining -= num_assigned
        num_full, remainder = divmod(remaining, max_length // length)
        extend_pack(0, (), num_full, length, max_length // length)
        extend_pack(0, (), 1, length, remainder)
    return [
        (pattern, num_sequences)
        for _, pattern, num_sequences in sorted(packs, reverse=True)
    ]


def _build_slot_table(patterns: list[tuple[Pattern, int]]) -> pa.Table:
    """Build one row per pattern and length, mapping a range of piece ranks to its first sequence and offset."""
    rows = []
    assigned_counts = Counter()
    first_sequence = 0
    for pattern, num_sequences in patterns:
        offset = 0
        for length, num_pieces in pattern:
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += num_pieces * num_sequences
            rows.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length],
                    first_sequence,
                    num_pieces,
                    offset,
                )
            )
            offset += length * num_pieces
        first_sequence += num_sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T),
        names=_SLOT_COLUMNS,
    )


def _tokenize_and_split(
    tokenizer: Broadcast,
    end_id: int,
    max_length: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        ids, offsets = encoder_for(tokenizer.value).documents(batch["text"], end_id)
        token_counts = np.diff(offsets)
        piece_counts = -(-token_counts // max_length)
        doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
        starts = concat_ranges(0, piece_counts) * max_length
        piece_offsets = np.append(offsets[doc_idx] + starts, len(ids))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "start": starts,
                "length": np.diff(piece_offsets),
                "doc_tokens": token_counts[doc_idx],
                "ids": binary_column(ids.astype("<u4", copy=False), piece_offsets),
            }
        )
