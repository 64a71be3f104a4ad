"""Toxicity scoring with a lexicon learned from labelled documents.

``abuse`` matches terms, including misspellings, and weights each match by its context. Logistic regression
converts the summed weights to a probability. The coefficients have an informative prior, so the model also
works with few labels or with only a predefined lexicon.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    exp,
    explode,
    expr,
    inline,
    least,
    lit,
    log1p,
    row_number,
    substring,
    when,
)

from smeltery.llm.abuse import Lexicon, find_terms, tokenize_words
from smeltery.llm.arrays import GOLDEN_GAMMA, changed, parent_indices, slice_batches
from smeltery.llm.documents import select_texts
from smeltery.llm.levenshtein import SUFFIX_WILDCARD
from smeltery.llm.workspace import Workspace
from smeltery.operators.joins import broadcast_if_small, lookup_join

# A word's weight is the toxic fraction of the examples containing it, smoothed with two clean pseudo-counts.
MIN_TERM_WEIGHT = 0.6

# Individual inflections are rare, so counts are pooled by prefix when enough distinct words share it.
STEM_LENGTHS = (5, 7)
WORDS_PER_STEM = 4

# Each toxic example contributes only its top-weighted words, to exclude rare words that co-occur with a real term.
TERMS_PER_EXAMPLE = 3

# Gaussian prior on the coefficients: intercept, all hits, the contribution of misspellings, and document length.
_PRIOR_MEAN = np.array([-3.0, 4.0, -0.5, 0.0])
_PRIOR_PRECISION = np.array([0.1, 0.1, 0.1, 10.0])

_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    coefficients: tuple[float, ...] = tuple(_PRIOR_MEAN.tolist())

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, toxicity probability (``score``) and lexicon matches (``hits``).

        Null and empty texts are scored like any text with no hits, and identical texts get the same score.
        Null and duplicate ids are handled according to the package's rules.
        """
        log_odds = sum(
            weight * feature
            for weight, feature in zip(self.coefficients, _feature_columns())
        )
        matches = find_terms(select_texts(docs), self.lexicon)
        return matches.select(
            "doc_id", (1 / (1 + exp(-log_odds))).alias("score"), "hits"
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Mapping[str, float] | None = None,
    max_words: int = 50_000,
) -> ToxicityModel:
    """Train on every document labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Conflicting labels resolve to toxic. ``known_terms`` and their weights are merged into the learned
    lexicon. ``max_words`` limits model size by capping both the learned terms and the allowlisted
    words, keeping those with the strongest evidence.
    """
    toxic = F.max(col("toxic").cast("boolean")).alias("toxic")
    labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(toxic)
    with Workspace() as workspace:
        examples = workspace.store(
            select_texts(docs).join(broadcast_if_small(labels), "doc_id"), "examples"
        )
        weights = _learn_term_weights(examples, max_words, workspace)
        weights |= {
            term.lower(): weight for term, weight in (known_terms or {}).items()
        }
        matches = find_terms(examples, Lexicon(weights)).join(
            examples.drop("text"), "doc_id"
        )
        matches = workspace.store(matches, "hits")

        # Words seen in only one clean example are not allowlisted: they are a proxy for unseen harmless words.
        misspelled = array_distinct(
            F.filter("hits", lambda hit: hit["edits"] > 0)["word"]
        )
        false_positives = (
            matches.filter("NOT toxic")
            .select(explode(misspelled).alias("word"))
            .groupBy("word")
            .count()
        )
        false_positives = false_positives.filter("count > 1").orderBy(
            desc("count"), "word"
        )
        allowlist = [word for word, _ in false_positives.take(max_words)]
        matches = matches.withColumn(
            "hits", F.filter("hits", lambda hit: ~hit["word"].isin(allowlist))
        )

        # The features have bounded cardinality, so the collected histogram is bounded in size too.
        features = [
            feature.alias(f"feature_{i}")
            for i, feature in enumerate(_feature_columns())
        ]
        histogram = (
            matches.groupBy(features).agg(count("*"), count_if("toxic")).collect()
        )
    return ToxicityModel(
        Lexicon(weights, frozenset(allowlist)),
        _fit_logistic_regression(np.array(sorted(histogram), float)),
    )


def _feature_columns() -> list[Column]:
    def log_total_weight(hits: Column) -> Column:
        total = aggregate(hits, lit(0.0), lambda acc, hit: acc + hit["weight"])
        return F.round(least(log1p(total), lit(3.0)), 1)

    overall = log_total_weight(col("hits"))
    exact = log_total_weight(F.filter("hits", lambda hit: hit["edits"] == 0))
    return [lit(1.0), overall, overall - exact, F.round(log1p("n_words"))]


def _fit_logistic_regression(histogram: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression to histogram rows of feature values, example count and toxic count.

    Each iteration minimizes a quadratic upper bound on the loss, so it can't overshoot (Jaakkola and Jordan, 2000).
    """
    *columns, example_counts, toxic_counts = histogram.reshape(
        -1, len(_PRIOR_MEAN) + 2
    ).T
    features = np.column_stack(columns)
    coefficients = _PRIOR_MEAN
    rhs = (
        features.T @ (toxic_counts - example_counts / 2)
        + _PRIOR_PRECISION * _PRIOR_MEAN
    )
    for _ in range(1000):
        margins = np.maximum(np.abs(features @ coefficients), 1e-6)
        curvature = example_counts * np.tanh(margins / 2) / (2 * margins)
        coefficients = np.linalg.solve(
            features.T * curvature @ features + np.diag(_PRIOR_PRECISION), rhs
        )
    return tuple(coefficients.tolist())


def _learn_term_weights(
    examples: DataFrame, max_words: int, workspace: Workspace
) -> dict[str, float]:
    """Learn term weights, counting toxic occurrences by distinct context so that duplicate documents count once."""
    occurrences = examples.filter("toxic").mapInArrow(
        _extract_word_contexts, "doc_id long, word string, context long"
    )
    occurrences = workspace.store(occurrences, "uses")
    clean_counts = examples.filter("NOT toxic").mapInArrow(
        _count_document_frequencies, "word string, clean long"
    )
    counts = occurrences.groupBy("word").agg(count_distinct("context").alias("toxic"))
    counts = (
        counts.unionByName(clean_counts, allowMissingColumns=True)
        .fillna(0)
        .groupBy("word")
        .sum()
    )
    counts = workspace.store(counts.toDF("word", "toxic", "clean"), "counts")

    stems = (
        when(
            F.length("word") >= length,
            concat(substring("word", 1, length), lit(SUFFIX_WILDCARD)),
        )
        for length in STEM_LENGTHS
    )
    forms = explode(array_compact(array("word", *stems))).alias("term")
    terms = (
        counts.select(forms, "toxic", "clean")
        .groupBy("term")
        .agg(
            expr("sum(toxic) / (sum(toxic + clean) + 2) weight"),
            expr("count_if(toxic > 0) words"),
        )
        .filter(col("weight") >= MIN_TERM_WEIGHT)
        .filter(
            ~col("term").endswith(SUFFIX_WILDCARD) | (col("words") >= WORDS_PER_STEM)
        )
    )
    candidates = lookup_join(
        counts.filter("toxic > 0").select("word", forms), terms, "term", "inner"
    ).groupBy("word")
    candidates = candidates.agg(
        F.max("weight").alias("best"), expr("collect_list(struct(term, weight)) terms")
    )
    rank = row_number().over(Window.partitionBy("doc_id").orderBy(desc("best"), "word"))
    ranked = lookup_join(occurrences, candidates, "word", "inner").withColumn(
        "rank", rank
    )
    top_terms = (
        ranked.filter(col("rank") <= TERMS_PER_EXAMPLE)
        .select(inline("terms"))
        .distinct()
    )
    return dict(top_terms.orderBy(desc("weight"), "term").take(max_words))


def _extract_word_contexts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each text's distinct words, with a hash of the two words adjacent to their first occurrence."""
    for batch in slice_batches(batches, _SLICE_BYTES):
        spans, words = tokenize_words(batch["text"])
        hashes = spans.hashes()
        doc_indices = parent_indices(spans.offsets)
        first_indices = np.unique(
            hashes + doc_indices.view(np.uint64) * GOLDEN_GAMMA, return_index=True
        )[1]
        has_previous = ~changed(doc_indices)
        contexts = np.roll(hashes, 1) * has_previous * GOLDEN_GAMMA + np.roll(
            hashes * has_previous, -1
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices[first_indices]),
                "word": words.take(first_indices),
                "context": contexts[first_indices].view(np.int64),
            }
        )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _SLICE_BYTES):
        spans, words = tokenize_words(batch["text"])
        encoded = words.dictionary_encode()
        doc_word_pairs = np.sort(
            parent_indices(spans.offsets) << 32 | encoded.indices.to_numpy()
        )
        doc_frequencies = np.bincount(
            doc_word_pairs[changed(doc_word_pairs)] & 0xFFFFFFFF
        )
        yield pa.record_batch({"word": encoded.dictionary, "clean": doc_frequencies})
