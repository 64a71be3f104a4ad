"""Detect abusive terms in text and weight each match by its context."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from smeltery.llm.arrays import (
    binary_column,
    list_column,
    parent_indices_at,
    slice_batches,
)
from smeltery.llm.levenshtein import FuzzyLexicon
from smeltery.llm.words import WordSpans, split_words

# Context window size, in words on each side of a term.
CONTEXT_WORDS = 5

# Cue words for direct address and reported speech in English, German, French and Spanish.
SECOND_PERSON_WORDS = frozenset(
    "you your yourself bist dich dein deine tu toi vous eres tú usted".split()
)
REPORTED_SPEECH_WORDS = frozenset(
    "said says wrote called quoted word term insult slur sagte schrieb nannte wort "
    "dit écrit traité mot dijo escribió llamó palabra".split()
)

# Weight multipliers for terms in direct address, reported speech and quotations. The default is 1.
ADDRESSED, REPORTED, QUOTED = 1.5, 0.5, 0.2

# Characters used to obfuscate a letter, as in "st*pid".
_OBFUSCATION_CHARS = b"*@$!"

_QUOTATION = re.compile(
    r'"[^"\n]{1,300}"|„[^“\n]{1,300}“|“[^”\n]{1,300}”|«[^»\n]{1,300}»'
)
_SLICE_BYTES = 2 << 20
_HITS_SCHEMA = "hits array<struct<word string, term string, edits long, place long, weight double>>"


@dataclass(frozen=True)
class Lexicon:
    """Lowercase terms with their weights, and an allowlist of harmless words excluded from fuzzy matching."""

    weights: Mapping[str, float]
    harmless: frozenset[str] = frozenset()

    @cached_property
    def automaton(self) -> FuzzyLexicon:
        return FuzzyLexicon(list(self.weights))


def find_terms(docs_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Match each document against the lexicon and return its ``doc_id``, ``n_words`` and ``hits``.

    Each hit contains the ``word``, the matched ``term``, their edit distance (``edits``), the word's index
    in the document (``place``) and a ``weight``, which is the term weight times the context multiplier.
    """
    find_hits = partial(_find, docs_df.sparkSession.sparkContext.broadcast(lexicon))
    return docs_df.select("doc_id", "text").mapInArrow(
        find_hits, f"doc_id long, n_words long, {_HITS_SCHEMA}"
    )


def tokenize_words(texts: pa.Array) -> tuple[WordSpans, pa.Array]:
    """Tokenize texts and return the word spans and token strings."""
    words = split_words(texts, inner=_OBFUSCATION_CHARS)
    return words, pc.binary_slice(binary_column(*words.spaced()), 1, 1 << 31).view(
        pa.string()
    )


def _find(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lexicon = shared.value
    terms = pa.array(list(lexicon.weights), pa.string())
    weights = np.array(list(lexicon.weights.values()))
    for batch in slice_batches(batches, _SLICE_BYTES):
        words, tokens = tokenize_words(batch["text"])
        encoded = tokens.dictionary_encode()
        vocab, token_ids = (
            encoded.dictionary.to_numpy(zero_copy_only=False),
            encoded.indices.to_numpy(),
        )
        term_ids, edit_distances = lexicon.automaton.match(vocab)
        term_ids[
            [i for i in np.flatnonzero(edit_distances) if vocab[i] in lexicon.harmless]
        ] = -1

        positions = np.flatnonzero((term_ids >= 0)[token_ids])
        hit_token_ids = token_ids[positions]
        hits = {
            "word": tokens.take(positions),
            "term": terms.take(term_ids[hit_token_ids]),
            "edits": edit_distances[hit_token_ids],
            "place": positions
            - words.offsets[parent_indices_at(words.offsets, positions)],
            "weight": weights[term_ids[hit_token_ids]]
            * _context_weights(words, tokens, positions),
        }
        hits = list_column(
            pa.record_batch(hits).to_struct_array(),
            np.searchsorted(positions, words.offsets),
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_words": np.diff(words.offsets), "hits": hits}
        )


def _context_weights(
    words: WordSpans, tokens: pa.Array, positions: np.ndarray
) -> np.ndarray:
    offsets = words.offsets
    doc_indices = parent_indices_at(offsets, positions)
    window = positions[:, None] + np.arange(-CONTEXT_WORDS, CONTEXT_WORDS + 1)
    context = tokens.take(
        np.clip(
            window, offsets[doc_indices, None], offsets[doc_indices + 1, None] - 1
        ).ravel()
    )

    def has_cue(cues: frozenset[str]) -> np.ndarray:
        is_cue = pc.is_in(context, pa.array(list(cues))).to_numpy(zero_copy_only=False)
        return is_cue.reshape(window.shape).any(axis=1)

    weights = np.where(
        _is_quoted(words, positions, doc_indices),
        QUOTED,
        np.where(has_cue(SECOND_PERSON_WORDS), ADDRESSED, 1),
    )
    return weights * np.where(has_cue(REPORTED_SPEECH_WORDS), REPORTED, 1)


def _is_quoted(
    words: WordSpans, positions: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    quote_boundaries = []
    for doc_index in np.unique(doc_indices):
        byte_offset = words.text_offsets[doc_index]
        char_offset = 0
        text = (
            words.data[byte_offset : words.text_offsets[doc_index + 1]]
            .tobytes()
            .decode()
        )
        for boundary in (
            boundary
            for quotation in _QUOTATION.finditer(text)
            for boundary in quotation.span()
        ):
            byte_offset = byte_offset + len(text[char_offset:boundary].encode())
            char_offset = boundary
            quote_boundaries.append(byte_offset)
    return np.searchsorted(quote_boundaries, words.starts[positions], "right") % 2 == 1
