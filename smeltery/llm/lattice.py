"""Forward-backward sums over all segmentations of words into pieces from a fixed vocabulary.

A word's lattice has one position before each byte and one at its end. Each piece found in the word is an
arc between two positions. The lattices of many words are concatenated for vectorised processing.
"""

import base64
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np

# A batch of arcs: source positions, target positions and piece ids. Sources are unique, as are targets.
_Arcs = tuple[np.ndarray, np.ndarray, np.ndarray]


class PieceVocabulary:
    """A trie of subword pieces. Every non-zero byte is a piece, so any word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        single_bytes = (bytes([byte]) for byte in range(256))
        self.pieces = sorted(
            piece for piece in {*pieces, *single_bytes} if piece and 0 not in piece
        )
        prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(len(piece) + 1)}
        )
        prefixes.sort(key=len)
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        # With this ordering, a node's id is also the index of its incoming edge in the sorted edge array.
        self._edges = np.array(
            [
                -1,
                *(node_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]),
                1 << 62,
            ]
        )
        self._piece_at = np.full(len(prefixes), -1, np.int32)
        self._piece_at[[node_ids[piece] for piece in self.pieces]] = range(
            len(self.pieces)
        )

    @classmethod
    def from_rank_file(cls, path: str) -> "PieceVocabulary":
        """Load a ``.tiktoken`` file with one Base64-encoded piece and its rank per line."""
        return cls(
            base64.b64decode(line.split()[0])
            for line in Path(path).read_bytes().splitlines()
            if line
        )

    def likelihoods(
        self, data: np.ndarray, offsets: np.ndarray, piece_probs: np.ndarray
    ) -> np.ndarray:
        """Compute each word's likelihood under each column of ``piece_probs`` with the forward algorithm."""
        lattice, starts, ends = _build_lattice_layout(data, offsets)
        forward = np.zeros((len(lattice), piece_probs.shape[1]))
        forward[starts] = 1
        for source, target, piece in self._arcs(lattice, starts):
            forward[target] = forward.take(target, 0) + forward.take(
                source, 0
            ) * piece_probs.take(piece, 0)
        return forward[ends]

    def expected_counts(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        word_counts: np.ndarray,
        piece_probs: np.ndarray,
    ) -> np.ndarray:
        """Compute expected piece counts from word counts, weighting each segmentation by its probability."""
        lattice, starts, ends = _build_lattice_layout(data, offsets)
        arcs = list(self._arcs(lattice, starts))
        forward = np.zeros(len(lattice))
        backward = np.zeros(len(lattice))
        expected = np.zeros(len(piece_probs))
        forward[starts] = 1
        for source, target, piece in arcs:
            forward[target] += forward[source] * piece_probs[piece]
        backward[ends] = word_counts / forward[ends]
        for source, target, piece in reversed(arcs):
            suffix_weight = piece_probs[piece] * backward[target]
            backward[source] += suffix_weight
            np.add.at(expected, piece, forward[source] * suffix_weight)
        return expected

    def _arcs(self, lattice: np.ndarray, starts: np.ndarray) -> Iterator[_Arcs]:
        """Yield all arcs in topological order: a position's incoming arcs precede its outgoing arcs."""
        while len(starts):
            source = starts
            target = starts + 1
            node = lattice[starts].astype(np.int64)
            while len(source):
                piece = self._piece_at[node]
                terminal = np.flatnonzero(piece >= 0)
                yield source[terminal], target[terminal], piece[terminal]
                edge = node << 8 | lattice[target]
                node = np.searchsorted(self._edges, edge)
                active = np.flatnonzero(self._edges[node] == edge)
                source = source[active]
                target = target[active] + 1
                node = node[active]
            starts = starts[lattice[starts + 1] != 0] + 1


def _build_lattice_layout(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated zero-terminated words and each word's start and end position."""
    lattice_offsets = offsets + np.arange(len(offsets))
    return (
        np.insert(data, offsets[1:], 0),
        lattice_offsets[:-1],
        lattice_offsets[1:] - 1,
    )
