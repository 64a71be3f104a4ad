"""Tests for toxicity scoring. All insults are synthetic test data and are not directed at anyone."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm import queries
from smeltery.llm.abuse import Lexicon
from smeltery.llm.levenshtein import FuzzyLexicon, allowed_edits
from smeltery.llm.queries import TOXICITY_THRESHOLD, read_table
from smeltery.llm.toxicity import ToxicityModel, train_toxicity_model
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    resolve_document_texts,
    documents,
    make_edge_case_rows,
    generate_text,
)

LEXICON_MODEL = ToxicityModel(
    Lexicon({"nitwit": 1.0, "blockheaded": 1.0, "oaf": 1.0}, frozenset({"blockaded"}))
)


def distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def scores(spark, model, rows):
    return dict(
        collect_sorted_rows(model.score(documents(spark, rows)), "doc_id", "score")
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@settings(max_examples=200)
@given(
    st.lists(st.text("aé", min_size=1, max_size=12), max_size=8),
    st.lists(st.text("aaééz", max_size=16)),
)
def test_fuzzy_match_finds_nearest_term_within_allowed_edits(terms, words):
    words = [
        *words,
        *(term[1:] for term in terms),
        *(f"{term[:3]}z{term[3:-1]}" for term in terms),
    ]
    term_indices, edits = FuzzyLexicon(terms).match(words)
    for word, match in zip(words, zip(edits, term_indices)):
        candidates = [(distance(word, term), index) for index, term in enumerate(terms)]
        allowed = [
            (num_edits, index)
            for num_edits, index in candidates
            if num_edits <= allowed_edits(terms[index])
        ]
        assert match == min(allowed, default=(0, -1))


def test_wildcard_term_matches_any_suffix_but_requires_exact_prefix():
    words = ["dolt", "doltish", "dolt" * 9, "dol", "boltish", "dolts", "adolt"]
    assert FuzzyLexicon(["dolts", "dolt*"]).match(words)[0].tolist() == [
        1,
        1,
        1,
        -1,
        -1,
        0,
        -1,
    ]


def test_flags_misspelled_terms_but_not_similar_benign_words(spark):
    docs = documents(
        spark, ["N1TWIT, nitw*t and blokheadded oaf!!", "the oak blockaded the road"]
    )
    hits = LEXICON_MODEL.score(docs).selectExpr("doc_id", "inline(hits)")
    assert collect_sorted_rows(hits, "doc_id", "place", "term", "edits") == [
        (0, 0, "nitwit", 1),
        (0, 1, "nitwit", 1),
        (0, 3, "blockheaded", 2),
        (0, 4, "oaf", 0),
    ]


def test_context_distinguishes_abuse_from_quotation(spark):
    texts = [
        "you are a nitwit",
        "what a big nitwit",
        "they wrote nitwit",
        "é the “nitwit” entry",
        "all well",
    ]
    targeted, untargeted, reported, quoted, clean = scores(
        spark, LEXICON_MODEL, texts
    ).values()
    assert targeted > untargeted >= TOXICITY_THRESHOLD > reported > quoted > clean


def test_edge_case_texts_have_valid_scores(spark):
    rows = [*make_edge_case_rows(), (1, f"{generate_text(1, 50_000)} you nitwit")]
    scores_by_doc = scores(spark, LEXICON_MODEL, rows)
    assert list(scores_by_doc) == list(resolve_document_texts(rows))
    assert [
        doc_id
        for doc_id, score in scores_by_doc.items()
        if not 0 < score < TOXICITY_THRESHOLD
    ] == [1]


def test_training_learns_toxic_terms_without_overfitting_to_duplicates(spark):
    toxic_texts = [
        f"{generate_text(n, 9)} {['dunderhead', 'lummox'][n % 2]} {generate_text(n + 50, 9)}"
        for n in range(20)
    ]
    texts = [
        *toxic_texts,
        *[toxic_texts[0]] * 30,
        *(generate_text(n, 20) for n in range(100, 200)),
    ]
    label_rows = [
        *((n, int(n < 50)) for n in range(150)),
        (0, 0),
        (None, 1),
        (60, None),
        (999, 1),
    ]
    model = train_toxicity_model(documents(spark, texts), labels(spark, label_rows))
    assert set(model.lexicon.weights) == {"dunderhead", "lummox"}
    exact, misspelled, clean = scores(
        spark, model, ["such a lummox", "you dunderhed", generate_text(0, 9)]
    ).values()
    assert min(exact, misspelled) >= TOXICITY_THRESHOLD > clean


def test_training_without_labels_uses_only_known_terms(spark):
    model = train_toxicity_model(
        documents(spark, []), labels(spark, []), known_terms={"Nitwit": 1.0}
    )
    known, unknown = scores(spark, model, ["nitwit", "lummox"]).values()
    assert known >= TOXICITY_THRESHOLD > unknown
    assert scores(spark, model, []) == {}
    assert scores(spark, ToxicityModel(Lexicon({})), ["nitwit"]) == {
        0: pytest.approx(0.05, abs=0.01)
    }


def test_held_out_f1_exceeds_threshold(spark, sample_dir):
    scored_df = queries.toxicity_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    f1 = (
        scored_df.filter("held_out")
        .selectExpr("2 * sum(toxic * predicted) / sum(toxic + predicted)")
        .first()[0]
    )
    assert f1 > 0.8
