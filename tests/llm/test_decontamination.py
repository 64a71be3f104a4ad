import random
from itertools import combinations

from smeltery.llm.decontamination import (
    MIN_MATCHING_WORDS,
    SEED_MASKS,
    WINDOW_WORDS,
    find_benchmark_overlaps,
    detect_contamination,
)
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    resolve_document_texts,
    documents,
    make_edge_case_rows,
    generate_text,
    replaced,
    with_conflicting_columns,
    words_of,
)


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def overlaps(doc, item):
    doc, item = words_of(doc), words_of(item)
    offsets = {
        doc_pos - item_pos
        for doc_pos, doc_word in enumerate(doc)
        for item_pos, item_word in enumerate(item)
        if doc_word == item_word
    }
    for offset in offsets:
        matches = [
            0 <= i + offset < len(doc) and doc[i + offset] == word
            for i, word in enumerate(item)
        ]
        if len(item) >= 6 and any(
            sum(matches[i : i + 13]) >= min(len(item), 10) for i in range(len(item))
        ):
            return True
    return False


def test_seed_masks_have_no_false_negatives():
    shifted_masks = [
        {start + i for i, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for start in range(WINDOW_WORDS - len(mask) + 1)
    ]
    for match_positions in combinations(range(WINDOW_WORDS), MIN_MATCHING_WORDS):
        assert any(mask.issubset(match_positions) for mask in shifted_masks)


def test_contamination_matches_brute_force_alignment(spark):
    rng = random.Random(4)
    texts = [
        generate_text(seed, num_words)
        for seed, num_words in enumerate([40, 25, 13, 11, 10, 8, 6, 5])
    ]
    long_text_suffix = make_edge_case_rows()[7][1][-200:]
    items = [
        *enumerate(texts),
        (0, texts[0]),
        (8, texts[1]),
        (9, None),
        (10, ""),
        (11, long_text_suffix),
    ]

    def make_leaked_text(doc_id):
        words = rng.choice(texts).split()[rng.choice([0, 0, 3]) :]
        passage = replaced(
            " ".join(words), (i for i in range(40) if rng.random() < doc_id % 5 / 10)
        )
        return f"{generate_text(100 + doc_id, doc_id % 4)} {passage.title()}. {generate_text(900 + doc_id, doc_id % 3)}"

    rows = [*map(make_leaked_text, range(200)), *make_edge_case_rows()]
    actual = (
        detect_contamination(documents(spark, rows), benchmark(spark, items))
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        (doc_id, sorted({item_id for item_id, item in items if overlaps(text, item)}))
        for doc_id, text in resolve_document_texts(rows).items()
    ]
    assert [(row.doc_id, row.item_ids) for row in actual] == expected
    assert all(row.contaminated == bool(row.item_ids) for row in actual)
    assert 40 < sum(row.contaminated for row in actual) < 160


def test_overlap_span_extends_across_substituted_words(spark):
    item = generate_text(1, 30)
    docs_df = documents(
        spark,
        [
            f"{generate_text(2, 7)} {replaced(item, range(4, 29, 5))} {generate_text(3, 9)}"
        ],
    )
    assert collect_sorted_rows(
        find_benchmark_overlaps(docs_df, benchmark(spark, [(None, item)]))
    ) == [(0, None, 7, 36, 25)]


def test_handles_empty_corpus_or_benchmark(spark):
    assert detect_contamination(
        documents(spark, []), benchmark(spark, [(1, generate_text(1, 30))])
    ).isEmpty()
    result_df = detect_contamination(
        documents(spark, [generate_text(1, 30)]), benchmark(spark, [])
    )
    assert collect_sorted_rows(result_df) == [(0, False, [], 0)]
