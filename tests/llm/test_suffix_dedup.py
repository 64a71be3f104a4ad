import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm import minimizers, queries, queries_sql, suffix_dedup
from smeltery.llm.spans import remove_text_spans
from smeltery.llm.suffix_dedup import remove_repeated_substrings, find_repeated_spans
from smeltery.llm.suffix_sort import build_lcp_array, build_suffix_array
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import (
    resolve_document_texts,
    documents,
    make_edge_case_rows,
    generate_text,
)


def reference_suffix_dedup(texts, length):
    seen = set()
    for doc_id, text in texts.items():
        data = text.encode()
        substrings = [
            data[offset : offset + length] for offset in range(len(data) - length + 1)
        ]
        mask = bytearray(len(data))
        for offset, substring in enumerate(substrings):
            if substring in seen:
                mask[offset : offset + length] = b"\1" * length
        seen.update(substrings)
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", mask)
        ]
        yield doc_id, len(data), sum(mask), spans, bytes(
            byte for byte, removed in zip(data, mask) if not removed
        )


def generate_overlapping_texts():
    """Generate texts from random excerpts of a few sources. Half of the texts also share a common passage."""
    rng = random.Random(3)
    sources = [generate_text(1, 300), generate_text(2, 40), "ab" * 200, "a" * 300]

    def sample_excerpt():
        source = rng.choice(sources)
        return source[
            (start := rng.randrange(len(source))) : start
            + rng.choice([20, 49, 50, 51, 200])
        ]

    passage = generate_text(3, 30)
    return [
        f"{sample_excerpt()}{generate_text(100 + n, 3)}{passage * (n % 2)}{sample_excerpt()}{sample_excerpt()}"
        for n in range(300)
    ]


@settings(max_examples=300)
@given(
    st.lists(st.sampled_from([b"\0", b"a", b"b", b"\xff", b"ab" * 15, b"b" * 20])),
    st.integers(1, 90),
)
def test_builds_correct_suffix_and_lcp_arrays(parts, depth):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[offset : offset + depth] for offset in suffix_array]
    padded = [prefix.ljust(depth, b"\0") for prefix in prefixes]
    assert sorted(suffix_array) == list(range(len(text)))
    assert padded == sorted(padded)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(50, 1 << 19), (50, 3000), (17, 20_000)]
)
def test_dedup_matches_reference_regardless_of_shard_size(
    spark, monkeypatch, length, shard_bytes
):
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(minimizers, "BUCKET_BYTES", 20 * shard_bytes)
    rows = [
        *generate_overlapping_texts(),
        *make_edge_case_rows(),
        (20_000, make_edge_case_rows()[7][1][1000:90_000]),
    ]
    actual = (
        remove_repeated_substrings(documents(spark, rows), length)
        .orderBy("doc_id")
        .toArrow()
        .to_pylist()
    )
    assert [tuple(row.values()) for row in actual] == list(
        reference_suffix_dedup(resolve_document_texts(rows), length)
    )


def test_spread_shard_emits_whole_spans_instead_of_per_byte_rows():
    texts = [random.Random(seed).randbytes(200) for seed in (1, 2, 1)]
    shard = pa.table(
        {"spread": [True] * 3, "doc_id": [1, 2, 3], "start": [7, 0, 0], "text": texts}
    )
    actual = collect_sorted_rows(suffix_dedup._search_shard(shard, 50))
    assert actual == [(1, 7, 207, texts[0]), (2, 0, 200, texts[1]), (3, 0, 200, None)]


def test_dedup_matches_reference_for_common_phrase_in_varying_contexts(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 400)
    rows = [
        f"{n * 7 % 53:04}, and then a phrase that all of them have: {n * 11 % 47:04}"
        for n in range(150)
    ]
    actual = (
        remove_repeated_substrings(documents(spark, rows), 32)
        .orderBy("doc_id")
        .toArrow()
        .to_pylist()
    )
    assert [tuple(row.values()) for row in actual] == list(
        reference_suffix_dedup(resolve_document_texts(rows), 32)
    )


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(5, 40)[:60]
    result_df = remove_repeated_substrings(
        documents(spark, [text[:30], text[30:], text]).coalesce(1)
    )
    assert collect_sorted_rows(result_df, "n_removed") == [(0,)] * 3


def test_span_removal_preserves_schema_and_multibyte_characters(spark):
    # In UTF-8, "é" and "è" share their first byte, while "é" and "©" share their last byte.
    docs = documents(spark, [f"é{'x' * 60}é", f"©{'x' * 60}è", None, "x" * 55])
    result_df = remove_text_spans(docs, find_repeated_spans(docs))
    assert result_df.dtypes == docs.dtypes
    assert collect_sorted_rows(result_df, "doc_id", "text")[1:] == [
        (1, "©è"),
        (2, None),
        (3, ""),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.repeated_strings(spark, small_dir),
        queries_sql.REPEATED_STRINGS,
        small_dir,
    )
