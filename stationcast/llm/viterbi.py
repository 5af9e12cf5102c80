"""Subword tokenization by streaming Viterbi search, vectorized across strings.

Each string occupies one vector lane and is read a character at a time. For every boundary the search
stores a backpointer: the last piece of the best path ending there. Only boundaries within one piece
length can still be extended. Once their paths converge on one boundary, the pieces before it are
final, so they are committed and their backpointers dropped. Unusually long strings would keep the
batch running after the rest have finished, so they use a scalar version of the same search.

For a unigram model the best path has the highest total score. A BPE model has no probabilities, but
its encoding is the unique path on which every adjacent pair is compatible, meaning that BPE encodes
their concatenation as the same two pieces (Berglund and van der Merwe, 2023). Restricted to those
transitions, the search produces exactly the same ids as standard BPE merging.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np

from stationcast.llm.pieces import NORMAL, Vocabulary
from stationcast.llm.vectors import GOLDEN_GAMMA

NO_PIECE = -1

# A unigram model scores an unknown character this far below its lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

CACHE_BITS = 21

# One vectorized step costs about as much as fifty characters of the scalar search.
MAX_LANE_CHARS = 4096


class _CachedFunction:
    """Apply an expensive function of two small integers to arrays, using a fixed-size cache."""

    def __init__(self, function: Callable[[int, int], int], dtype: type):
        self._function = function
        self._keys = np.full(1 << CACHE_BITS, -1)
        self._values = np.zeros(1 << CACHE_BITS, dtype)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        slots = (keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - CACHE_BITS).view(np.int64)
        values = self._values[slots]
        misses = (self._keys[slots] != keys).nonzero()[0]
        if misses.size:
            new_keys, inverse = np.unique(keys[misses], return_inverse=True)
            results = [
                self._function(*divmod(key, 1 << 32)) for key in new_keys.tolist()
            ]
            values[misses] = np.array(results)[inverse]
            self._keys[slots[misses]] = keys[misses]
            inserted = misses[self._keys[slots[misses]] == keys[misses]]
            self._values[slots[inserted]] = values[inserted]
        return values


class StreamingViterbi:
    """A streaming Viterbi decoder for one vocabulary. `window` is the maximum piece length."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._unknown = vocabulary.unknown_id
        self._ids = vocabulary.ids_of(NORMAL)
        self._priority = {
            text: vocabulary.scores[piece] for text, piece in self._ids.items()
        }
        self.window = max(map(len, self._ids))

        self._score = np.array(vocabulary.scores, float)
        self._score[self._unknown] = min(self._priority.values()) - UNKNOWN_PENALTY
        self._length = np.ones(len(vocabulary.texts), int)
        self._shorter = np.full(len(vocabulary.texts), NO_PIECE)
        for text, piece in self._ids.items():
            if len(text) > 1:
                self._length[piece], self._shorter[piece] = len(
                    text
                ), self._longest_end(text[1:])

        # A lane's state is the longest suffix of its text that is a prefix of some piece.
        self._states = sorted(
            {text[:n] for text in self._ids for n in range(len(text) + 1)}
        )
        self._state_of = {text: state for state, text in enumerate(self._states)}
        self._depth = np.array([len(text) for text in self._states])
        self._longest = np.array([self._longest_end(text) for text in self._states])
        self._next_states = _CachedFunction(self._next_state, np.int32)
        self._stay_apart = _CachedFunction(self._stays_apart, bool)

    def _longest_end(self, text: str) -> int:
        """Return the id of the longest piece that is a suffix of `text`, or the unknown id."""
        while text and text not in self._ids:
            text = text[1:]
        return self._ids.get(text, self._unknown)

    def _next_state(self, state: int, code: int) -> int:
        text = self._states[state] + chr(code)
        while text not in self._state_of:
            text = text[1:]
        return self._state_of[text]

    def _stays_apart(self, left: int, right: int) -> bool:
        """Check whether BPE encodes the concatenation of two pieces as those same pieces."""
        expected = [
            self._vocabulary.texts[i] for i in (left, right) if i != self._unknown
        ]
        symbols = list("".join(expected))
        while len(symbols) > 1:
            priorities = [
                self._priority.get(a + b, -math.inf) for a, b in pairwise(symbols)
            ]
            if (best := max(priorities)) == -math.inf:
                break
            pos = priorities.index(best)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        return symbols == expected

    def _allowed_pieces(
        self, pieces: np.ndarray, backptrs: np.ndarray, row: int
    ) -> np.ndarray:
        """Shorten each lane's piece until it is BPE-compatible with the preceding piece."""
        lanes = np.arange(len(pieces))
        while (lanes := lanes[self._shorter[pieces[lanes]] != NO_PIECE]).size:
            candidates = pieces[lanes]
            lanes = lanes[
                ~self._stay_apart(
                    backptrs[row - self._length[candidates], lanes], candidates
                )
            ]
            pieces[lanes] = self._shorter[pieces[lanes]]
        return pieces

    def _likeliest_pieces(
        self, pieces: np.ndarray, path_scores: np.ndarray, read: int
    ) -> np.ndarray:
        """Select the best of each lane's piece and its suffixes. `path_scores` is a ring buffer."""
        best = np.full(len(pieces), -np.inf)
        lanes = np.arange(len(pieces))
        candidates = pieces.copy()
        while lanes.size:
            total = (
                path_scores[(read - self._length[candidates]) % len(path_scores), lanes]
                + self._score[candidates]
            )
            improved = total > best[lanes]
            best[lanes[improved]], pieces[lanes[improved]] = (
                total[improved],
                candidates[improved],
            )
            candidates = self._shorter[candidates]
            lanes = lanes[candidates != NO_PIECE]
            candidates = candidates[candidates != NO_PIECE]
        path_scores[read % len(path_scores), : len(best)] = best
        return pieces

    def _meeting_rows(self, backptrs: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Return each lane's convergence point: the last row shared by all extendable paths."""
        row = len(backptrs) - 1
        min_rows = row - self._depth[states]
        survives = np.arange(len(backptrs))[:, None] >= min_rows
        while (lanes := (min_rows < row).nonzero()[0]).size:
            lanes = lanes[survives[row, lanes]]
            prev_rows = row - self._length[backptrs[row, lanes]]
            survives[prev_rows, lanes] = True
            min_rows[lanes] = np.minimum(min_rows[lanes], prev_rows)
            row -= 1
        return min_rows

    def stream(self, codes: Iterable[int]) -> Iterator[int]:
        """Tokenize one string of any length, yielding each piece as soon as it is committed."""
        next_state, is_compatible = map(
            lru_cache(1 << 16), (self._next_state, self._stays_apart)
        )
        length = self._length.data
        next_suffix = self._shorter.data
        score = self._score.data
        backptrs = [self._unknown]
        path_scores = [0.0]
        state = 0
        commit_threshold = self.window

        def iter_suffixes(piece: int) -> Iterator[int]:
            while piece != NO_PIECE:
                yield piece
                piece = next_suffix[piece]

        def score_path(piece: int) -> float:
            return path_scores[-length[piece]] + score[piece]

        def backtrack(row: int) -> list[int]:
            pieces = []
            while row:
                pieces.append(backptrs[row])
                row -= length[backptrs[row]]
            return pieces[::-1]

        for code in codes:
            state = next_state(state, code)
            candidates = iter_suffixes(self._longest.item(state))
            if self._vocabulary.by_merges:
                best = next(
                    piece
                    for piece in candidates
                    if is_compatible(backptrs[-length[piece]], piece)
                )
            else:
                best = max(candidates, key=score_path)
            path_scores.append(score_path(best))
            backptrs.append(best)
            if len(backptrs) > commit_threshold:
                survivors = set(
                    range(len(backptrs) - 1 - self._depth[state], len(backptrs))
                )
                while len(survivors) > 1:
                    survivors.remove(row := max(survivors))
                    survivors.add(row - length[backptrs[row]])
                yield from backtrack(convergence_row := survivors.pop())
                del backptrs[:convergence_row], path_scores[:convergence_row]
                commit_threshold = 2 * len(backptrs) + self.window
        yield from backtrack(len(backptrs) - 1)

    def split(self, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokenize the strings delimited by `offsets`.

        Returns the id of the piece ending at each code point, or `NO_PIECE` if none ends there.
        """
        piece_ids = np.full(len(codes), NO_PIECE, np.int32)
        n_long = np.count_nonzero(np.diff(offsets) > MAX_LANE_CHARS)
        long_indices, order = np.split(np.argsort(-np.diff(offsets)), [n_long])
        for start, end in zip(
            offsets[long_indices], offsets[long_indices + 1], strict=True
        ):
            pieces = np.fromiter(self.stream(codes[start:end].data), np.int32)
            piece_ids[start + np.cumsum(self._length[pieces]) - 1] = pieces

        # Lanes are sorted by descending length, so the active ones always form a prefix.
        starts = offsets[order]
        neg_lengths = -np.diff(offsets)[order]
        states, committed = np.zeros((2, len(order)), int)
        path_scores = np.zeros(
            (0 if self._vocabulary.by_merges else self.window + 1, len(order))
        )
        backptrs = np.full((1, len(order)), self._unknown, np.int32)
        base = 0

        while n_lanes := backptrs.shape[1]:
            # Back off exponentially while paths have not converged, to keep the cost linear.
            n_buffered = len(backptrs)
            n_new = min(
                max(self.window, n_buffered), -neg_lengths[0] - base - n_buffered + 1
            )
            backptrs = np.concatenate([backptrs, np.zeros((n_new, n_lanes), np.int32)])
            for row in range(n_buffered, len(backptrs)):
                active = slice(neg_lengths.searchsorted(-(base + row), side="right"))
                states[active] = self._next_states(
                    states[active], codes[starts[active] + base + row - 1]
                )
                longest = self._longest[states[active]]
                if self._vocabulary.by_merges:
                    backptrs[row, active] = self._allowed_pieces(longest, backptrs, row)
                else:
                    backptrs[row, active] = self._likeliest_pieces(
                        longest, path_scores, base + row
                    )

            running = slice(
                neg_lengths.searchsorted(-(base + len(backptrs)), side="right")
            )
            commit_ends = -neg_lengths[:n_lanes]
            commit_ends[running] = base + self._meeting_rows(
                backptrs[:, running], states[running]
            )
            lanes = np.arange(n_lanes)
            ends = commit_ends.copy()
            while (lanes := lanes[ends[lanes] > committed[lanes]]).size:
                pieces = backptrs[ends[lanes] - base, lanes]
                piece_ids[starts[lanes] + ends[lanes] - 1] = pieces
                ends[lanes] -= self._length[pieces]
            committed = commit_ends[running]
            new_base = committed.min(initial=base + len(backptrs) - 1)
            backptrs = backptrs[new_base - base :, running]
            base = new_base
        return piece_ids
