import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, expr

from smeltery.llm import queries
from smeltery.llm.arrays import flatten_bytes
from smeltery.llm.language import train_language_model
from smeltery.llm.lattice import PieceVocabulary
from smeltery.llm.queries import LANGUAGE_VOCABULARY, read_table, vocabulary_path
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    resolve_document_texts,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)

VOCABULARY = PieceVocabulary([b"ab", b"ba", b"aba", b" a", b"abab", b"bbbb"])
WORDS = [b" abab", b"a", b"ababab", b"bbbbb", b"xyz"]
EXAMPLES = [
    (
        1,
        "the weather is fine and the children are playing with their friends in the garden "
        * 3,
        "en",
    ),
    (
        2,
        "das Wetter ist schön und die Kinder spielen mit ihren Freunden im Garten " * 3,
        "de",
    ),
    (3, "unlabelled rows teach nothing", None),
    (4, None, "en"),
]


def enumerate_segmentations(word):
    if not word:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


def train_model(spark, examples):
    docs_df = with_conflicting_columns(
        spark.createDataFrame(examples, "doc_id long, text string, lang string")
    )
    return train_language_model(docs_df, vocabulary_path(LANGUAGE_VOCABULARY))


@pytest.fixture(scope="module")
def model(spark):
    return train_model(spark, EXAMPLES)


def test_likelihood_sums_over_all_segmentations():
    probs = np.random.default_rng(1).random((len(VOCABULARY.pieces), 3))
    expected = [
        sum(
            probs[segmentation].prod(axis=0)
            for segmentation in enumerate_segmentations(word)
        )
        for word in WORDS
    ]
    assert np.allclose(
        VOCABULARY.likelihoods(*flatten_bytes(pa.array(WORDS)), probs), expected
    )


def test_expected_counts_weight_segmentations_by_posterior():
    probs = np.random.default_rng(2).random(len(VOCABULARY.pieces))
    counts = np.array([1, 2, 3, 4, 5])
    expected = np.zeros(len(probs))
    for word, count in zip(WORDS, counts):
        likelihood = sum(
            math.prod(probs[segmentation])
            for segmentation in enumerate_segmentations(word)
        )
        for segmentation in enumerate_segmentations(word):
            np.add.at(
                expected,
                segmentation,
                count * math.prod(probs[segmentation]) / likelihood,
            )
    assert np.allclose(
        VOCABULARY.expected_counts(*flatten_bytes(pa.array(WORDS)), counts, probs),
        expected,
    )


def test_predict_handles_edge_case_texts(spark, model):
    rows = [
        "The garden is fine.",
        "DIE KINDER spielen!",
        "12 34",
        *make_edge_case_rows(),
    ]
    predictions = {
        doc_id: (lang, score)
        for doc_id, lang, score in collect_sorted_rows(
            model.predict(documents(spark, rows))
        )
    }
    assert list(predictions) == list(resolve_document_texts(rows))
    assert [predictions[0][0], predictions[1][0]] == ["en", "de"] and min(
        predictions[0][1], predictions[1][1]
    ) > 0.99
    assert [doc_id for doc_id in predictions if predictions[doc_id] == ("und", 0)] == [
        2,
        10_000,
        10_001,
        10_002,
        10_003,
    ]
    assert all(
        lang in ("en", "de", "und") and 0 <= score <= 1
        for lang, score in predictions.values()
    )


def test_drops_documents_with_unidentified_language(spark, model):
    russian_text = "Сегодня хорошая погода, и дети играют с друзьями в саду"
    docs_df = documents(spark, ["the children are playing", russian_text, "123", None])
    filtered_df = model.drop_unidentified(docs_df)
    assert (filtered_df.columns, collect_sorted_rows(filtered_df, "doc_id")) == (
        docs_df.columns,
        [(0,)],
    )


def test_untrained_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    untrained_model = train_model(spark, [])
    docs_df = documents(spark, ["some words", "123"])
    assert collect_sorted_rows(untrained_model.predict(docs_df)) == [
        (0, "und", 0),
        (1, "und", 0),
    ]
    assert collect_sorted_rows(
        untrained_model.drop_unidentified(docs_df), "doc_id"
    ) == [(0,)]
    assert untrained_model.predict(documents(spark, [])).isEmpty()


def test_held_out_accuracy_exceeds_threshold(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    predictions_df = queries.document_languages(spark, sample_dir).join(
        docs_df, "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .agg(avg(expr("int(lang = lang_pred)")))
        .first()[0]
        > 0.98
    )
