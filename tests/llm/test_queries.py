"""Tests for the built-in queries on tables with only empty or null content."""

import pytest

from smeltery.llm import queries
from tests.comparing import collect_sorted_rows

EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
END_ID_CRC32 = 2583214201

TABLES = {
    "documents": (
        "doc_id long, text string, lang string",
        [(1, None, "en"), (2, "", None)],
    ),
    "labels": ("doc_id long, toxic int", [(1, 0), (2, None)]),
    "benchmark": ("item_id long, text string", [(None, None)]),
    "embeddings": (
        "vec_id long, embedding array<float>",
        [(0, None), (1, [None]), (100, [])],
    ),
}

EXPECTED = {
    queries.repeated_strings: [(1, 0, 0, 0, EMPTY_SHA256), (2, 0, 0, 0, EMPTY_SHA256)],
    queries.near_duplicates: [(1, 1, False), (2, 1, True)],
    queries.toxicity_scores: [
        (doc_id, False, pytest.approx(0.05, abs=0.04), 0) for doc_id in (1, 2)
    ],
    queries.stored_tokens: [(1, 0, 1, END_ID_CRC32), (2, 1, 1, END_ID_CRC32)],
    queries.benchmark_leaks: [(1, False, [], 0), (2, False, [], 0)],
    queries.nearest_embeddings: [],
    queries.repeated_chunks: [(1, 0, 0, [], ""), (2, 0, 0, [], "")],
    queries.document_languages: [(1, False, "und", 0), (2, False, "und", 0)],
    queries.packed_pieces: [
        (1, 0, 1, END_ID_CRC32, 1, 0, 0),
        (2, 0, 1, END_ID_CRC32, 1, 0, 1),
    ],
}


@pytest.fixture(scope="module")
def blank_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("blank")
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_handles_empty_and_null_values(spark, blank_dir, query):
    assert collect_sorted_rows(query(spark, blank_dir)) == EXPECTED[query]
