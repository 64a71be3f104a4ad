"""Detect benchmark contamination in training documents, tolerating word substitutions.

A spaced *seed* is a hash of the words that a mask selects from a window of text. Documents and benchmark items
are joined on their seeds, and each hit gives a candidate alignment that is then verified word by word.
A Bloom filter of the benchmark seeds removes nearly all clean documents before the shuffle.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    when,
    xxhash64,
)

from smeltery.llm.arrays import (
    combine_hashes,
    list_column,
    parent_indices_at,
    slice_batches,
)
from smeltery.llm.documents import readable, select_texts, without
from smeltery.llm.shipping import with_library_shipped
from smeltery.llm.words import split_words
from smeltery.llm.workspace import Workspace, stored
from smeltery.operators.joins import lookup_join

# An overlap requires at least MIN_MATCHING_WORDS matches within a window of WINDOW_WORDS words.
MIN_MATCHING_WORDS = 10
WINDOW_WORDS = 13

# For any three substitutions in a 13-word window, at least one mask can be placed to select only matching words.
SEED_MASKS = ("1111011", "11001111", "1101010011", "11100001011", "110100010011")

# The Bloom filter is capped at 32 MB. Overfilling it sends more false positives to the join but loses no matches.
_FILTER_BITS_PER_SEED = 256
_MAX_FILTER_BITS = 1 << 28
_BLOOM_PROBES = 4

_SLICE_BYTES = 1 << 18
_SEEDS_SCHEMA = "words array<long>, seeds array<struct<seed long, place long>>"


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, min_words: int = 6
) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated`` flag, matching ``item_ids`` and ``equal_words``.

    ``equal_words`` counts matches in the best overlap, or is 0. See ``find_benchmark_overlaps`` for the criteria.
    """
    overlaps_by_doc = find_benchmark_overlaps(docs, benchmark, min_words).groupBy(
        "doc_id"
    )
    item_ids = sort_array(collect_set("item_id"))
    overlaps_by_doc = overlaps_by_doc.agg(
        item_ids.alias("items"), F.max("equal_words").alias("most")
    )
    return (
        select_texts(docs)
        .join(overlaps_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            isnotnull("most").alias("contaminated"),
            coalesce("items", array()).alias("item_ids"),
            coalesce("most", lit(0)).alias("equal_words"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_words: int = 6
) -> DataFrame:
    """Drop documents that overlap any benchmark item, preserving all columns."""
    return without(docs, find_benchmark_overlaps(docs, benchmark, min_words))


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_words: int = 6
) -> DataFrame:
    """Find all alignments where a document matches a benchmark item (``item_id``, ``text``) on 10 of 13 words.

    Returns ``doc_id``, ``item_id``, the overlap's zero-based ``first_word`` and ``last_word`` in the document,
    and its match count, ``equal_words``. Case and punctuation are ignored. Items under ten words must match in
    full, and items under ``min_words``, including null and empty ones, never match. All items are checked
    regardless of their ids. Null and duplicate document ids are handled by ``deduplicate_by_key``.
    """
    items = (
        with_library_shipped(benchmark).select("item_id", readable("text")).distinct()
    )
    items = items.withColumn("item", xxhash64("item_id", "text"))
    with Workspace() as workspace:
        extract_seeds = partial(_extract_item_seeds, min_words)
        seeded_items = items.select("item", "text").mapInArrow(
            extract_seeds, f"item long, {_SEEDS_SCHEMA}"
        )
        items = workspace.store(seeded_items.join(items.drop("text"), "item"), "items")
        item_seeds = items.select("item", inline("seeds")).withColumnRenamed(
            "place", "item_place"
        )

        word_count = size("words")
        short_lengths_agg = collect_set(
            when(word_count < MIN_MATCHING_WORDS, word_count)
        )
        seed_count, short_lengths = items.agg(
            F.sum(size("seeds")), short_lengths_agg
        ).first()
        bloom_filter = docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(item_seeds, seed_count or 0)
        )
        scan_docs = partial(
            _extract_document_seeds,
            [*SEED_MASKS, *("1" * n for n in short_lengths)],
            bloom_filter,
        )
        candidates = workspace.store(
            select_texts(docs).mapInArrow(scan_docs, f"doc_id long, {_SEEDS_SCHEMA}"),
            "suspects",
        )

        hits = lookup_join(
            candidates.select("doc_id", inline("seeds")), item_seeds, "seed", "inner"
        )
        aligned = hits.selectExpr(
            "doc_id", "item", "place - item_place AS shift"
        ).distinct()
        aligned = lookup_join(
            aligned,
            items.select("item", "item_id", col("words").alias("item_words")),
            "item",
        )
        return stored(
            _verify_alignments(aligned.join(candidates.drop("seeds"), "doc_id")),
            "overlaps",
        )


def _verify_alignments(aligned: DataFrame) -> DataFrame:
    doc_words = col("words")
    item_words = col("item_words")
    shift = col("shift").cast("int")
    positions = sequence(
        greatest(shift, lit(0)), least(shift + size(item_words), size(doc_words)) - 1
    )
    matches = aligned.select(
        "doc_id",
        "item_id",
        F.filter(
            positions, lambda pos: doc_words[pos] == item_words[pos - shift]
        ).alias("equal"),
        least(size(item_words), lit(MIN_MATCHING_WORDS)).alias("needed"),
    )
    windows = arrays_zip(
        "equal", F.slice("equal", "needed", size("equal")).alias("through")
    )
    matching_windows = F.filter(
        windows, lambda window: window["through"] - window["equal"] < WINDOW_WORDS
    )
    first = array_min(matching_windows["equal"])
    last = array_max(matching_windows["through"])
    return matches.select(
        "doc_id",
        "item_id",
        first.alias("first_word"),
        last.alias("last_word"),
        (array_position("equal", last) - array_position("equal", first) + 1).alias(
            "equal_words"
        ),
    ).filter(isnotnull("first_word"))


def _build_bloom_filter(seeds: DataFrame, seed_count: int) -> np.ndarray:
    num_bits = min(
        1 << (_FILTER_BITS_PER_SEED * (seed_count + 1)).bit_length(), _MAX_FILTER_BITS
    )
    high = shiftrightunsigned("seed", 32)
    low = col("seed").bitwiseAND(0xFFFFFFFF)
    probes = array(*((high + probe * low) % num_bits for probe in range(_BLOOM_PROBES)))
    cells = (
        seeds.select(explode(probes).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("cell"))
        .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, "<i8")
    bitset[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitset.view(np.uint8)


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the positions of the seeds that may be in the Bloom filter."""
    positions = np.arange(len(seeds))
    for probe in range(_BLOOM_PROBES):
        bit_idx = (
            (seeds >> 32) + probe * (seeds & 0xFFFFFFFF) & len(bloom_filter) * 8 - 1
        ).view(np.int64)
        hits = np.flatnonzero(
            bloom_filter[bit_idx >> 3] >> (bit_idx.astype(np.uint8) & 7) & 1 == 1
        )
        positions, seeds = positions[hits], seeds[hits]
    return positions


def _hash_spaced_seeds(hashes: np.ndarray, mask: str) -> np.ndarray:
    return combine_hashes(
        hashes, [offset for offset, bit in enumerate(mask) if bit == "1"]
    ) + int(mask, 2)


def _extract_item_seeds(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        words = split_words(batch["text"])
        hashes = words.hashes()
        offsets = words.offsets
        mask_seeds = []
        lengths = np.repeat(np.diff(offsets), np.diff(offsets))
        eligible_by_mask = {
            "1" * n: lengths == n for n in range(max(min_words, 1), MIN_MATCHING_WORDS)
        }
        eligible_by_mask |= dict.fromkeys(
            SEED_MASKS, lengths >= max(min_words, MIN_MATCHING_WORDS)
        )
        for mask, eligible in eligible_by_mask.items():
            seeds = _hash_spaced_seeds(hashes, mask)
            mask_seeds.append(
                _drop_cross_document_seeds(
                    seeds, np.flatnonzero(eligible[: len(seeds)]), mask, offsets
                )
            )
        yield _build_seed_batch(batch.drop_columns("text"), hashes, offsets, mask_seeds)


def _extract_document_seeds(
    masks: Sequence[str], known: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        words = split_words(batch["text"])
        hashes = words.hashes()
        offsets = words.offsets
        mask_seeds = []
        for mask in masks:
            seeds = _hash_spaced_seeds(hashes, mask)
            mask_seeds.append(
                _drop_cross_document_seeds(
                    seeds, _probe_bloom_filter(seeds, known.value), mask, offsets
                )
            )
        yield _build_seed_batch(batch.drop_columns("text"), hashes, offsets, mask_seeds)


def _drop_cross_document_seeds(
    seeds: np.ndarray, positions: np.ndarray, mask: str, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    positions = positions[
        positions + len(mask) <= offsets[parent_indices_at(offsets, positions) + 1]
    ]
    return seeds[positions], positions


def _build_seed_batch(
    ids: pa.RecordBatch,
    hashes: np.ndarray,
    offsets: np.ndarray,
    mask_seeds: list[tuple[np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    """Build a batch of ids, word hashes and seeds for the texts that have at least one seed."""
    seeds, positions = map(np.concatenate, zip(*mask_seeds))
    order = np.argsort(positions)
    seeds = seeds[order].view(np.int64)
    positions = positions[order]
    seed_offsets = np.searchsorted(positions, offsets)
    relative_positions = positions - offsets[parent_indices_at(offsets, positions)]
    seed_structs = pa.StructArray.from_arrays(
        [seeds, relative_positions], ["seed", "place"]
    )
    batch = ids.append_column("words", list_column(hashes.view(np.int64), offsets))
    return batch.append_column("seeds", list_column(seed_structs, seed_offsets)).filter(
        np.diff(seed_offsets) > 0
    )
