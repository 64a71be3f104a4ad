import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from smeltery.llm import near_dedup
from smeltery.llm.arrays import mix64
from smeltery.llm.bagminhash import signatures
from smeltery.llm.near_dedup import choose_lsh_params, cluster_near_duplicates
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    resolve_document_texts,
    documents,
    make_edge_case_rows,
    generate_text,
    replaced,
    words_of,
)


def compute_signatures(bags, signature_size):
    entries = [
        (bag_id, *item) for bag_id, bag in enumerate(bags) for item in bag.items()
    ]
    bag_ids, elements, weights = np.array(entries).T
    return signatures(
        mix64(elements.astype(np.uint64)), weights, bag_ids, signature_size
    )


def reference_near_dedup(texts):
    def hash_shingle_occurrences(text):
        words = words_of(text) or [text]
        shingle_counts = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
        return {
            hash((shingle, occurrence))
            for shingle, count in shingle_counts.items()
            for occurrence in range(count)
        }

    bags, cluster_ids = {
        doc_id: hash_shingle_occurrences(text) for doc_id, text in texts.items()
    }, dict(zip(texts, texts))
    for left_id, right_id in combinations(texts, 2):
        intersection_size = len(bags[left_id] & bags[right_id])
        if cluster_ids[left_id] != cluster_ids[
            right_id
        ] and 9 * intersection_size >= 4 * (len(bags[left_id]) + len(bags[right_id])):
            min_id, max_id = sorted([cluster_ids[left_id], cluster_ids[right_id]])
            cluster_ids = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in cluster_ids.items()
            }
    return list(cluster_ids.items())


@pytest.mark.parametrize(
    ("one", "other"),
    [
        (dict.fromkeys(range(90), 1), dict.fromkeys(range(10, 100), 1)),
        ({1: 3}, {1: 4}),
        ({1: 5, 2: 1}, {1: 7, 2: 2, 3: 1}),
        ({1: 1_000_000, 2: 17}, {1: 600_001, 2: 300_000}),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard_similarity(one, other):
    left_signature, right_signature = compute_signatures([one, other], 20_000)
    similarity = (Counter(one) & Counter(other)).total() / (
        Counter(one) | Counter(other)
    ).total()
    assert (left_signature == right_signature).mean() == pytest.approx(
        similarity, abs=0.012
    )


def test_signature_is_independent_of_other_bags_in_batch():
    bags = [{1: 1}, {1: 9, 2: 300}, dict.fromkeys(range(5000), 2)]
    assert (
        compute_signatures(bags, 160)
        == np.vstack([compute_signatures([bag], 160) for bag in bags])
    ).all()


def test_lower_thresholds_use_fewer_rows_per_lsh_band():
    assert [choose_lsh_params(threshold) for threshold in (0.5, 0.8, 1)] == [
        (80, 2),
        (32, 5),
        (1, 160),
    ]


def test_clusters_match_all_pairs_comparison(spark):
    rng = random.Random(1)
    base_text = generate_text(1, 300)
    variants = [
        replaced(generate_text(n % 20, 150), rng.sample(range(150), n % 7), n)
        for n in range(140)
    ]
    transitive_chain = [
        replaced(base_text, range(0, 20 * step, 5)) for step in range(12)
    ]
    at_threshold = [
        generate_text(50, 44),
        generate_text(50, 54),
        generate_text(51, 43),
        generate_text(51, 54),
    ]
    same_shingle_sets = [
        "la " * 100,
        "la " * 110,
        "la " * 300,
        base_text.upper().replace(" ", ", "),
    ]
    rows = [
        *variants,
        *transitive_chain,
        *at_threshold,
        *same_shingle_sets,
        *make_edge_case_rows(),
    ]
    assert collect_sorted_rows(
        cluster_near_duplicates(documents(spark, rows))
    ) == reference_near_dedup(resolve_document_texts(rows))


def test_finds_all_near_duplicates_in_oversized_buckets(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 2000)
    rng = random.Random(2)
    passage = generate_text(1, 120)
    shared_prefix_texts = [
        f"{passage} {generate_text(100 + n // 2, 10 + n // 4)} end{n}"
        for n in range(150)
    ]
    borderline_texts = [
        replaced(generate_text(2, 100), rng.sample(range(100), 2), n)
        for n in range(120)
    ]
    duplicates = [replaced(generate_text(3, 200), [n], n) for n in range(100)] + [
        generate_text(4, 30)
    ] * 200
    rows = rng.sample(shared_prefix_texts + borderline_texts + duplicates, 570)
    assert collect_sorted_rows(
        cluster_near_duplicates(documents(spark, rows))
    ) == reference_near_dedup(resolve_document_texts(rows))


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
