from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from smeltery.llm import queries
from smeltery.llm.packing import assemble_sequences, pack_documents, shortest_pack_first
from smeltery.llm.queries import PACKING_TOKENIZER, vocabulary_path
from tests.llm.corpora import (
    resolve_document_texts,
    documents,
    make_edge_case_rows,
    generate_text,
)

ROWS = [
    *(generate_text(n, n % 70) for n in range(200)),
    *[generate_text(1, 9)] * 100,
    "one" + " two" * 126,
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def pieces(spark):
    return pack_documents(
        documents(spark, ROWS), vocabulary_path(PACKING_TOKENIZER), 1, max_length=128
    )


@settings(max_examples=200)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)))
def test_packing_patterns_preserve_length_histogram(histogram):
    packed_counts = Counter()
    for pattern, num_sequences in shortest_pack_first(histogram, 64):
        assert 0 < sum(length * num_pieces for length, num_pieces in pattern) <= 64
        packed_counts.update(
            {length: num_pieces * num_sequences for length, num_pieces in pattern}
        )
    assert packed_counts == histogram


def test_piece_is_assigned_to_shortest_sequence():
    assert sorted(shortest_pack_first({8: 1, 6: 1, 2: 1}, 10)) == [
        (((6, 1), (2, 1)), 1),
        (((8, 1),), 1),
    ]
    assert shortest_pack_first({3: 7}, 10) == [(((3, 3),), 2), (((3, 1),), 1)]


def test_each_token_appears_in_exactly_one_piece(pieces):
    tokenizer = Tokenizer.from_file(vocabulary_path(PACKING_TOKENIZER))
    token_ids_by_doc = defaultdict(list)
    rows = pieces.orderBy("doc_id", "start").collect()
    for piece in rows:
        assert (piece.start, piece.length * 4) == (
            len(token_ids_by_doc[piece.doc_id]),
            len(piece.ids),
        )
        token_ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    texts = resolve_document_texts(ROWS)
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    assert token_ids_by_doc == {
        doc_id: [*encoding.ids, 1] for doc_id, encoding in zip(texts, encodings)
    }
    assert all(
        piece.doc_tokens == len(token_ids_by_doc[piece.doc_id]) for piece in rows
    )


def test_sequences_are_contiguous_and_right_padded(pieces):
    unpadded = defaultdict(bytes)
    for piece in pieces.orderBy("sequence_id", "offset").collect():
        assert piece.offset * 4 == len(unpadded[piece.sequence_id])
        unpadded[piece.sequence_id] += piece.ids
    assert list(unpadded) == list(range(len(unpadded)))
    assert max(map(len, unpadded.values())) == 128 * 4
    assembled = {
        row.sequence_id: row.ids for row in assemble_sequences(pieces, 7, 128).collect()
    }
    assert assembled == {
        sequence_id: token_bytes + b"\7\0\0\0" * (128 - len(token_bytes) // 4)
        for sequence_id, token_bytes in unpadded.items()
    }


def test_real_corpus_has_high_packing_efficiency(spark, sample_dir):
    pieces_df = queries.packed_pieces(spark, sample_dir)
    num_tokens, num_sequences = pieces_df.selectExpr(
        "sum(length)", "count(DISTINCT sequence_id)"
    ).first()
    assert num_tokens / (num_sequences * 2048) > 0.99


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(
        documents(spark, []), vocabulary_path(PACKING_TOKENIZER), 1
    ).isEmpty()
