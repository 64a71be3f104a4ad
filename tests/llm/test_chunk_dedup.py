import re
from itertools import pairwise

import numpy as np

from smeltery.llm.chunk_dedup import (
    find_chunk_boundaries,
    gear_hashes,
    remove_repeated_chunks,
)
from tests.llm.corpora import (
    resolve_document_texts,
    documents,
    make_edge_case_rows,
    generate_text,
)


def split_into_chunks(text):
    data = text.encode()
    boundaries = find_chunk_boundaries(
        np.frombuffer(data, np.uint8), np.array([0, len(data)]), 48
    )
    return [data[start:end] for start, end in pairwise(boundaries)]


def reference_chunk_dedup(texts):
    seen = set()
    for doc_id, text in texts.items():
        chunks = split_into_chunks(text)
        duplicate_mask = b"".join(
            bytes([chunk in seen]) * len(chunk) for chunk in chunks
        )
        seen.update(chunks)
        removal_mask = re.sub(
            b"\1{64,}", lambda match: b"\2" * len(match[0]), duplicate_mask
        )
        yield doc_id, bytes(
            byte for byte, flag in zip(text.encode(), removal_mask) if flag != 2
        ).decode()


def test_gear_hashes_match_bytewise_rolling_hash():
    data = np.frombuffer(generate_text(1, 50).encode(), np.uint8)
    rolling_hash = 0
    expected = []
    for i in range(len(data)):
        rolling_hash = (
            (rolling_hash << 1) + int(gear_hashes(data[i : i + 1])[0])
        ) & 0xFFFF
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


def test_chunks_are_size_bounded_valid_utf8_and_reconstruct_text():
    for text in resolve_document_texts(
        make_edge_case_rows() + [(1, "語" * 999)]
    ).values():
        assert "".join(chunk.decode() for chunk in split_into_chunks(text)) == text
        assert all(0 < len(chunk) < 400 for chunk in split_into_chunks(text))


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(2, 2000)
    changed_chunks = set(
        split_into_chunks(f"{text[:5000]} something new {text[5000:]}")
    ) - set(split_into_chunks(text))
    assert 1 <= len(changed_chunks) <= 3


def test_removes_duplicate_passages_and_preserves_other_text(spark):
    originals = [generate_text(n, 51) for n in range(40)]
    passages = [originals[n % 40 * (n % 3 > 0)] for n in range(120)]
    copies = [
        f"{generate_text(100 + n, n % 9)} {passage} {generate_text(500 + n, 9)}"
        for n, passage in enumerate(passages)
    ]
    rows = [*originals, *copies, *make_edge_case_rows()]
    actual = remove_repeated_chunks(documents(spark, rows)).orderBy("doc_id").collect()
    assert [(row.doc_id, row.text) for row in actual] == list(
        reference_chunk_dedup(resolve_document_texts(rows))
    )
    assert [row.doc_id for row in actual if row.n_removed] == [*range(40, 160), 10_006]
    assert all(row.n_bytes - row.n_removed == len(row.text.encode()) for row in actual)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(documents(spark, [])).isEmpty()
