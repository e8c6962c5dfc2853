"""Tokenization as a best-path search over a lattice of pieces, using max-plus algebra.

Each transition between pieces has a weight. For a unigram model it is the piece's score. For BPE it is 0 if the two
pieces are unchanged when encoded together, and negative infinity otherwise: a sequence is the BPE encoding of its
text if and only if every adjacent pair passes that test (Berglund and van der Merwe, 2023).

The state at a chunk boundary is the piece covering the next character. A chunk's transfer matrix holds the best path
weight from each state at its start boundary to each state at its end boundary.
"""

import math
from collections import defaultdict
from functools import lru_cache, reduce
from itertools import batched, pairwise

import numpy as np

from tillhouse.llm.piece_model import PieceModel

# A Unicode noncharacter, so it does not occur in any piece.
_SEPARATOR = "\U0010ffff"
# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0


class PieceLattice:
    def __init__(self, model: PieceModel):
        self._model = model
        self._longest = max(map(len, model.scores))
        self._unknown_score = min(model.scores.values()) - _UNKNOWN_PENALTY
        self._step = (
            self._unigram_step
            if model.is_unigram
            else lru_cache(1 << 16)(self._bpe_step)
        )

    def states(self, text: str, boundary: int) -> list[tuple[int, str]]:
        """Return the pieces that could cover `text[boundary]`, each with its start offset from the boundary."""
        if boundary == len(text):
            return [(0, "")]
        starts = range(max(0, boundary - self._longest + 1), boundary + 1)
        return [
            (pos - boundary, piece)
            for pos in starts
            for piece in self._pieces_at(text, pos)
            if pos + len(piece) > boundary
        ]

    def transfer_matrix(self, text: str, start: int, stop: int) -> np.ndarray:
        """Compute the transfer matrix between two chunk boundaries, up to an additive constant."""
        text, stop = self._without_middle(text, start, stop)
        entry_states = self.states(text, start)
        exit_states = self.states(text, stop)
        matrix = np.full((len(entry_states), len(exit_states)), -np.inf)
        paths_by_end = defaultdict(list)
        for (offset, piece), weights in zip(
            entry_states, np.where(np.eye(len(entry_states)), 0, -np.inf)
        ):
            paths_by_end[start + offset + len(piece)].append((piece, weights))
        for pos in range(start + 1, stop + 1):
            predecessors = paths_by_end.pop(pos, ())
            for piece in self._pieces_at(text, pos):
                transitions = [
                    (weights, self._step(prev_piece, piece))
                    for prev_piece, weights in predecessors
                ]
                if not (
                    path_weights := [
                        weights + score
                        for weights, score in transitions
                        if score > -math.inf
                    ]
                ):
                    continue
                if piece and pos + len(piece) <= stop:
                    paths_by_end[pos + len(piece)].append(
                        (piece, reduce(np.maximum, path_weights))
                    )
                else:
                    matrix[:, exit_states.index((pos - stop, piece))] = reduce(
                        np.maximum, path_weights
                    )
        return matrix

    def _without_middle(self, text: str, start: int, stop: int) -> tuple[str, int]:
        """Collapse the text between the outermost positions no piece spans; it adds the same weight to every path."""

        def is_forced_boundary(pos: int) -> bool:
            return text[pos - 1 : pos + 1] not in self._model.inner_pairs

        first = next(filter(is_forced_boundary, range(start + 1, stop + 1)), None)
        if first is None:
            return text, stop
        last = next(filter(is_forced_boundary, range(stop, start, -1)))
        return text[:first] + _SEPARATOR + text[last:], first + 1 + stop - last

    def _pieces_at(self, text: str, pos: int) -> list[str]:
        """Return the character at `pos`, even if unknown, and longer pieces starting there; `[""]` at end of text."""
        substrings = (
            text[pos:end]
            for end in range(pos + 2, min(pos + self._longest, len(text)) + 1)
        )
        return [
            text[pos : pos + 1],
            *filter(self._model.scores.__contains__, substrings),
        ]

    def _unigram_step(self, piece: str, _next_piece: str) -> float:
        return self._model.scores.get(piece, self._unknown_score)

    def _bpe_step(self, piece: str, next_piece: str) -> float:
        encode = self._model.verbatim.encode
        is_atomic = len(piece) == 1 or len(encode(piece)) == 1
        may_merge = piece[-1] + next_piece[:1] in self._model.inner_pairs
        preserves_boundary = not may_merge or encode(piece + next_piece) == encode(
            piece
        ) + encode(next_piece)
        return 0.0 if is_atomic and preserves_boundary else -math.inf


def max_plus(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left[:, :, None] + right[None, :, :]).max(axis=1)


def find_best_path_states(matrices: list[np.ndarray]) -> list[int]:
    """Return the best path's state at each boundary, by tree-reducing the matrices and backtracking top-down."""
    levels = [matrices]
    while len(levels[-1]) > 1:
        levels.append([reduce(max_plus, pair) for pair in batched(levels[-1], 2)])
    (root_matrix,) = levels.pop()
    states = [
        int(state)
        for state in np.unravel_index(root_matrix.argmax(), root_matrix.shape)
    ]
    for level in reversed(levels):
        level_states = []
        for (entry_state, exit_state), pair in zip(pairwise(states), batched(level, 2)):
            level_states.append(entry_state)
            if len(pair) == 2:
                level_states.append(
                    int((pair[0][entry_state] + pair[1][:, exit_state]).argmax())
                )
        states = [*level_states, states[-1]]
    return states
