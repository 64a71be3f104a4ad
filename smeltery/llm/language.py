"""Language identification with unigram models that marginalise over all segmentations.

All languages share one fixed vocabulary of subword pieces, and each has its own probability for every piece.
The likelihood of a text under a language is the sum over all its segmentations. Pieces never cross word
boundaries, so that sum factorises over words, and each distinct word is scored only once.

Training uses expectation maximisation (Kudo, 2018) on the word counts of all labelled documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from smeltery.llm.arrays import (
    binary_column,
    flatten_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    slice_batches,
)
from smeltery.llm.documents import deduplicate_by_key, select_texts, without
from smeltery.llm.lattice import PieceVocabulary
from smeltery.llm.words import WordCache, split_words
from smeltery.llm.workspace import Workspace, stored

UNDETERMINED = "und"

# Bounds the model size: it stores one probability per language and piece.
MAX_LANGUAGES = 500

# Additive smoothing: the total pseudo-count as a fraction of a language's piece count, and its minimum.
_SMOOTHING_FRACTION = 0.01
_SMOOTHING_COUNT = 50

# Longer words are split into chunks, whose probabilities cannot underflow given the smoothing above.
_MAX_WORD_BYTES = 40

_SLICE_BYTES = 2 << 20
_WORDS_TIMES_LANGUAGES = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """Unigram model with piece-by-language probabilities (``chances``) and document shares (``priors``)."""

    vocabulary: PieceVocabulary
    languages: tuple[str, ...]
    priors: np.ndarray
    chances: np.ndarray

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its most likely language (``lang_pred``) and posterior (``score``).

        The posterior includes a uniform background model, so text in an unknown language scores near 0.
        Ties are broken by language name. Text without letters, including null and empty text, is labelled
        ``und`` with a score of 0, as is all text if the model has no languages. Null and duplicate ids are
        handled as in the rest of the package.
        """
        texts = select_texts(docs).withColumn("lettered", _has_letter())
        predict = partial(_predict, docs.sparkSession.sparkContext.broadcast(self))
        return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double")

    def drop_unidentified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Keep documents whose identified language scores at least ``min_score``, preserving all columns.

        A model with no languages cannot score text, so it keeps every document that contains a letter.
        """
        if not self.languages:
            return deduplicate_by_key(docs).filter(_has_letter())
        is_unidentified = (col("score") < min_score) | (
            col("lang_pred") == UNDETERMINED
        )
        return without(
            docs, stored(self.predict(docs).filter(is_unidentified), "rejected")
        )


def train_language_model(
    docs: DataFrame, vocabulary_path: str, iterations: int = 2
) -> LanguageModel:
    """Train a model on the full text of every document whose ``lang`` is not null.

    The vocabulary is a ``.tiktoken`` rank file. Non-letter characters and case are ignored.
    """
    vocabulary = PieceVocabulary.from_rank_file(vocabulary_path)
    examples = (
        select_texts(docs, "lang")
        .withColumn("lang", col("lang").cast("string"))
        .dropna(subset="lang")
    )
    doc_counts = dict(
        examples.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"expected at most {MAX_LANGUAGES} different values of lang")

    piece_counts = np.zeros((len(vocabulary.pieces), len(doc_counts)))
    priors = np.array(
        [count / sum(doc_counts.values()) for count in doc_counts.values()]
    )
    model = LanguageModel(
        vocabulary, tuple(doc_counts), priors, _smoothed_probabilities(piece_counts)
    )
    with Workspace() as workspace:
        count_words = partial(_count_words, model.languages)
        words = examples.mapInArrow(count_words, "language int, word binary, n long")
        words = workspace.store(
            words.groupBy("language", "word").agg(F.sum("n").alias("n")), "words"
        )
        for _ in range(iterations):
            e_step = partial(
                _compute_expected_counts,
                docs.sparkSession.sparkContext.broadcast(model),
            )
            expected = words.mapInArrow(
                e_step, "piece long, language long, uses double"
            )
            totals = (
                expected.groupBy("piece", "language")
                .agg(F.sum("uses").alias("uses"))
                .toArrow()
            )
            piece_counts = np.zeros_like(piece_counts)
            piece_counts[totals["piece"].to_numpy(), totals["language"].to_numpy()] = (
                totals["uses"].to_numpy()
            )
            model = replace(model, chances=_smoothed_probabilities(piece_counts))
    return model


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _smoothed_probabilities(piece_counts: np.ndarray) -> np.ndarray:
    totals = piece_counts.sum(axis=0)
    pseudo_counts = np.maximum(totals * _SMOOTHING_FRACTION, _SMOOTHING_COUNT)
    return (piece_counts + pseudo_counts / len(piece_counts)) / (totals + pseudo_counts)


def _extract_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the space-prefixed words in ``texts`` and the index of each word's source text."""
    words = split_words(texts, "LM")
    data, offsets = words.spaced()
    n_chunks = -(-np.diff(offsets) // _MAX_WORD_BYTES)
    starts = (
        np.repeat(offsets[:-1], n_chunks) + concat_ranges(0, n_chunks) * _MAX_WORD_BYTES
    )
    return binary_column(data, np.append(starts, len(data))), parent_indices(
        lengths_to_offsets(n_chunks)[words.offsets]
    )


def _count_words(
    languages: tuple[str, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            texts = batch.filter(pc.equal(batch["lang"], language))
            partials = [
                _extract_words(chunk["text"])[0].value_counts()
                for chunk in slice_batches([texts], _SLICE_BYTES)
            ]
            counts = pa.Table.from_struct_array(pa.chunked_array(partials))
            grouped = counts.group_by("values", use_threads=False)
            for sums in grouped.aggregate([("counts", "sum")]).to_batches():
                language_ids = np.full(len(sums), languages.index(language), np.int32)
                yield pa.record_batch(
                    {
                        "language": language_ids,
                        "word": sums["values"],
                        "n": sums["counts_sum"],
                    }
                )


def _compute_expected_counts(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = shared.value
    piece_counts = np.zeros_like(model.chances)
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            words = batch.filter(pc.equal(batch["language"], language))
            piece_probs = model.chances[:, language]
            piece_counts[:, language] += model.vocabulary.expected_counts(
                *flatten_bytes(words["word"]), words["n"].to_numpy(), piece_probs.copy()
            )
    piece, language = np.nonzero(piece_counts)
    yield pa.record_batch(
        {"piece": piece, "language": language, "uses": piece_counts[piece, language]}
    )


def _predict(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = shared.value
    n_languages = len(model.languages)
    piece_probs = np.column_stack(
        [model.chances, np.full(len(model.chances), 1 / len(model.chances))]
    )
    log_priors = np.log(np.append(model.priors, _SMOOTHING_FRACTION))
    cache = WordCache(partial(_log_likelihoods, model.vocabulary, piece_probs))
    for batch in slice_batches(batches, _SLICE_BYTES):
        words, doc_idx = _extract_words(batch["text"])
        words = words.dictionary_encode()
        word_logliks = (
            flatten_bytes(cache.results(words.dictionary))[0]
            .view(np.float32)
            .reshape(-1, n_languages + 1)
        )
        doc_logliks = [
            np.bincount(doc_idx, column.take(words.indices), len(batch))
            for column in word_logliks.T
        ]
        log_joint = log_priors + np.column_stack(doc_logliks)
        posterior = np.exp(
            log_joint - np.logaddexp.reduce(log_joint, axis=1, keepdims=True)
        )

        is_classifiable = batch["lettered"].to_numpy(zero_copy_only=False) & (
            n_languages > 0
        )
        best = np.where(
            is_classifiable,
            log_joint[:, : max(n_languages, 1)].argmax(axis=1),
            n_languages,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang_pred": pa.array([*model.languages, UNDETERMINED]).take(best),
                "score": posterior[np.arange(len(batch)), best] * is_classifiable,
            }
        )


def _log_likelihoods(
    vocabulary: PieceVocabulary, chances: np.ndarray, words: pa.Array
) -> pa.Array:
    chunk_size = _WORDS_TIMES_LANGUAGES // chances.shape[1]
    chunks = (
        flatten_bytes(words[start : start + chunk_size])
        for start in range(0, len(words), chunk_size)
    )
    logliks = np.log(
        np.vstack([vocabulary.likelihoods(*chunk, chances) for chunk in chunks])
    ).astype(np.float32)
    return binary_column(logliks.ravel(), np.arange(len(words) + 1) * chances.shape[1])
