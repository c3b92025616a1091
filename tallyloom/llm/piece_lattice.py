"""Segmentation lattices over a fixed vocabulary of subword pieces, summed with the forward-backward algorithm.

The computation is vectorised: each NumPy step advances every word by one character, for all languages. A very long
word would run most of those steps alone, so its pieces are looked up in chunks instead, which gives the same sums.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyloom.llm.text_batches import lengths_to_offsets

# Fallback piece for any single out-of-vocabulary character, so that every word has a segmentation.
UNKNOWN_PIECE_ID = 0

_CODE_POINT_BITS = 21

_CHUNK_LENGTH = 1_024


class PieceTrie:
    """A vocabulary trie stored as a sorted table of (state, character) transitions. Piece IDs start at 1."""

    def __init__(self, pieces: Iterable[str]):
        piece_ids = {
            piece: piece_id
            for piece_id, piece in enumerate(sorted(set(pieces)), start=1)
        }
        # Shortlex order keeps the transitions sorted, and each prefix's index is its state.
        prefixes = sorted(
            {piece[:end] for piece in piece_ids for end in range(len(piece) + 1)},
            key=_shortlex_key,
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        transitions = [
            states[prefix[:-1]] << _CODE_POINT_BITS | ord(prefix[-1])
            for prefix in prefixes[1:]
        ]
        self._moves = np.array([-1, *transitions], np.int64)
        self._piece_of_state = np.array(
            [piece_ids.get(prefix, UNKNOWN_PIECE_ID) for prefix in prefixes], np.int32
        )
        self.size = len(piece_ids) + 1
        self.longest = max(map(len, piece_ids), default=1)

    def advance(
        self, states: np.ndarray, characters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of inputs with a valid transition, their next states, and the pieces that end there."""
        keys = states << _CODE_POINT_BITS | characters
        next_states = np.searchsorted(self._moves, keys, "right") - 1
        matched = np.flatnonzero(self._moves[next_states] == keys)
        return matched, next_states[matched], self._piece_of_state[next_states[matched]]


class Arcs(NamedTuple):
    """Lattice arcs for pieces with the same length and end position, at most one per word."""

    length: int
    words: np.ndarray
    pieces: np.ndarray


class Lattice:
    """The segmentation lattice of a batch of non-empty words.

    Probabilities are matrices of shape (pieces, languages). Sums are computed in log space to avoid underflow.
    """

    def __init__(self, trie: PieceTrie, words: list[str]):
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        is_short = lengths <= _CHUNK_LENGTH
        self._long = {
            index: _ChunkedLattice(trie, words[index])
            for index in np.flatnonzero(~is_short)
        }
        # Sort by descending length, so the words still active at any position form a prefix of the batch.
        order = np.argsort(-lengths[is_short], kind="stable")
        self._order = np.flatnonzero(is_short)[order]
        self._running = np.cumsum(np.bincount(lengths[is_short], minlength=1)[::-1])[
            ::-1
        ].tolist()
        characters = _code_points("".join(compress(words, is_short.tolist())))
        self._arcs = list(
            self._find_arcs(
                trie, characters, lengths_to_offsets(lengths[is_short])[order]
            )
        )

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each word in each language, marginalised over all segmentations."""
        totals = np.empty(
            (len(self._order) + len(self._long), log_probabilities.shape[1])
        )
        for scores, ended in zip(self._forward(log_probabilities), self._ended()):
            totals[self._order[ended]] = scores[ended]
        for index, lattice in self._long.items():
            totals[index] = lattice.log_likelihoods(log_probabilities)
        return totals

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count in one language, over all segmentations of the weighted words."""
        forward = [scores[:, 0] for scores in self._forward(log_probabilities[:, None])]
        backward = [np.full(n_active, -np.inf) for n_active in self._running]
        log_weights = np.log(weights[self._order])
        counts = np.zeros(len(log_probabilities))
        for end, ended in reversed(list(enumerate(self._ended()))[1:]):
            backward[end][ended] = log_weights[ended] - forward[end][ended]
            for length, words, pieces in self._arcs[end - 1]:
                suffix_scores = backward[end][words] + log_probabilities[pieces]
                np.add.at(
                    counts, pieces, np.exp(forward[end - length][words] + suffix_scores)
                )
                backward[end - length][words] = np.logaddexp(
                    backward[end - length][words], suffix_scores
                )
        return counts + sum(
            weights[index] * lattice.expected_counts(log_probabilities)
            for index, lattice in self._long.items()
        )

    def _find_arcs(
        self, trie: PieceTrie, characters: np.ndarray, starts: np.ndarray
    ) -> Iterator[list[Arcs]]:
        """Yield the arcs ending at each position. The first entry holds the single-character arcs of all active words."""
        frontier: list[tuple[int, np.ndarray, np.ndarray]] = []
        for pos, n_active in enumerate(self._running[1:]):
            active_words = np.arange(n_active)
            current_chars = characters[starts[:n_active] + pos]
            arcs = [
                Arcs(1, active_words, np.full(n_active, UNKNOWN_PIECE_ID, np.int32))
            ]
            next_frontier = []
            for length, words, states in [
                (1, active_words, np.zeros(n_active, np.int64)),
                *frontier,
            ]:
                words = words[: np.searchsorted(words, n_active)]
                matched, states, pieces = trie.advance(
                    states[: len(words)], current_chars[words]
                )
                words = words[matched]
                if length == 1:
                    arcs[0].pieces[words] = pieces
                elif (complete := np.flatnonzero(pieces)).size:
                    arcs.append(Arcs(length, words[complete], pieces[complete]))
                if len(words):
                    next_frontier.append((length + 1, words, states))
            frontier = next_frontier
            yield arcs

    def _forward(self, log_probabilities: np.ndarray) -> list[np.ndarray]:
        forward = [np.zeros((self._running[0], log_probabilities.shape[1]))]
        for end, (char_arcs, *longer_arcs) in enumerate(self._arcs, start=1):
            base_scores = forward[-1][: len(char_arcs.words)] + log_probabilities.take(
                char_arcs.pieces, axis=0
            )
            # Sum relative to the single-character path; no other path exceeds it by enough to overflow.
            relative_sum = np.ones_like(base_scores)
            for length, words, pieces in longer_arcs:
                path_scores = forward[end - length].take(
                    words, axis=0
                ) + log_probabilities.take(pieces, axis=0)
                relative_sum[words] += np.exp(
                    path_scores - base_scores.take(words, axis=0)
                )
            forward.append(base_scores + np.log(relative_sum))
        return forward

    def _ended(self) -> list[slice]:
        """Return the slice of words that end at each position."""
        return [
            slice(n_active_next, n_active)
            for n_active, n_active_next in pairwise([*self._running, 0])
        ]


class _ChunkedLattice:
    """The lattice of a single word of any length. Each chunk resumes from the previous chunk's last forward scores."""

    # Marks an empty cell in a chunk's table, which has a row per position and a column per piece length, longest first.
    _NO_PIECE = -1

    def __init__(self, trie: PieceTrie, word: str):
        self._trie = trie
        self._characters = _code_points(word)
        self._starts = range(0, len(word), _CHUNK_LENGTH)

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        return deque(self._forward(log_probabilities), maxlen=1)[0][-1]

    def expected_counts(self, log_probabilities: np.ndarray) -> np.ndarray:
        forward_chunks = list(self._forward(log_probabilities))
        max_len = self._trie.longest
        counts = np.zeros(len(log_probabilities))
        carry = [*[-np.inf] * (max_len - 1), -forward_chunks[-1][-1]]
        for start, forward in zip(reversed(self._starts), reversed(forward_chunks)):
            pieces, arcs = self._table(start, log_probabilities)
            backward = np.concatenate([np.full(len(arcs), -np.inf), carry])
            for pos in reversed(range(len(arcs))):
                backward[pos : pos + max_len] = np.logaddexp(
                    backward[pos : pos + max_len], arcs[pos] + backward[pos + max_len]
                )
            np.add.at(
                counts,
                pieces,
                np.exp(
                    sliding_window_view(forward[:-1], max_len)
                    + arcs
                    + backward[max_len:, None]
                ),
            )
            carry = backward[:max_len]
        return counts

    def _forward(self, log_probabilities: np.ndarray) -> Iterator[np.ndarray]:
        max_len = self._trie.longest
        forward = np.full((max_len, *log_probabilities.shape[1:]), -np.inf)
        forward[-1] = 0
        for start in self._starts:
            _, arcs = self._table(start, log_probabilities)
            forward = np.concatenate([forward[-max_len:], np.empty_like(arcs[:, 0])])
            for pos, incoming_arcs in enumerate(arcs):
                forward[pos + max_len] = np.logaddexp.reduce(
                    forward[pos : pos + max_len] + incoming_arcs
                )
            yield forward

    def _table(
        self, start: int, log_probabilities: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and log probabilities of the pieces that end in a chunk, including those that start before it."""
        max_len = self._trie.longest
        stop = min(start + _CHUNK_LENGTH, len(self._characters))
        table = np.full((stop - start, max_len), self._NO_PIECE)
        table[:, -1] = UNKNOWN_PIECE_ID
        positions = np.arange(max(0, start - max_len + 1), stop)
        states = np.zeros_like(positions)
        for length in range(1, max_len + 1):
            positions = positions[positions < stop]
            matched, states, pieces = self._trie.advance(
                states[: len(positions)], self._characters[positions]
            )
            is_found = (pieces != UNKNOWN_PIECE_ID) & (positions[matched] >= start)
            table[positions[matched[is_found]] - start, -length] = pieces[is_found]
            positions = positions[matched] + 1
        arcs = log_probabilities[table]
        arcs[table == self._NO_PIECE] = -np.inf
        return table, arcs


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _shortlex_key(prefix: str) -> tuple[int, str]:
    return len(prefix), prefix
