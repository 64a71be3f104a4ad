import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm.arrays import binary_column
from smeltery.llm.documents import deduplicate_by_key, select_texts
from smeltery.llm.words import WordCache, split_words
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    resolve_document_texts,
    documents,
    make_edge_case_rows,
    words_of,
)


@settings(max_examples=200)
@given(st.lists(st.text("aAbÉß日𐐀7 _.\n—😀\0", max_size=40), min_size=1, max_size=5))
def test_split_words_returns_lowercase_alphanumeric_runs(texts):
    words = split_words(pa.array(texts))
    expected = [word for text in texts for word in words_of(text)]
    assert [
        word.decode()[1:] for word in binary_column(*words.spaced()).to_pylist()
    ] == expected
    assert (words.offsets[1:] - words.offsets[:-1]).tolist() == [
        len(words_of(text)) for text in texts
    ]
    hashes = words.hashes().tolist()
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


def test_full_cache_computes_misses_and_retains_earliest_entries():
    cache_misses = []
    words = [f"w{i}".encode() for i in range(100)]
    cache = WordCache(
        lambda uncached: cache_misses.extend(uncached.to_pylist())
        or pc.binary_reverse(uncached),
        capacity=500,
    )
    for batch in (words, words[::-1]):
        assert cache.results(pa.array(batch)).to_pylist() == [
            word[::-1] for word in batch
        ]
    assert (cache_misses.count(words[0]), cache_misses.count(words[-1])) == (1, 2)


def test_edge_case_rows_are_deduplicated_by_doc_id(spark):
    docs = documents(spark, make_edge_case_rows())
    assert collect_sorted_rows(select_texts(docs)) == list(
        resolve_document_texts(make_edge_case_rows()).items()
    )
    assert deduplicate_by_key(docs).columns == docs.columns


def test_invalid_utf8_byte_decodes_to_replacement_character(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert collect_sorted_rows(select_texts(docs)) == [
        (1, "a\N{REPLACEMENT CHARACTER}b")
    ]
