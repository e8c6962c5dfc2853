"""The CGK embedding of edit distance into Hamming distance (Chakraborty, Goldenberg and Koucký, 2016), with LSH.

A random walk scans a sequence left to right. Each step emits the current symbol, and a random bit derived from the
step and symbol decides whether to advance. Walks over similar sequences diverge at an edit but tend to realign, so
their embeddings agree at many positions. An LSH signature samples a few embedding positions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

PADDING = np.uint32(0)
SIGNATURES_PER_WALK = 4
POSITIONS_PER_SIGNATURE = 4


@dataclass(frozen=True)
class CgkHasher:
    """Hashes fixed-size windows by sampling positions from independent CGK random walks."""

    coins: np.ndarray
    places: np.ndarray
    mixers: np.ndarray

    @classmethod
    def draw(cls, size: int, n_walks: int, rng: np.random.Generator) -> CgkHasher:
        """Create a random hasher. Walks advance every other step on average, so they run for `2 * size` steps."""
        sample_shape = (POSITIONS_PER_SIGNATURE, SIGNATURES_PER_WALK, n_walks)
        positions = rng.random((2 * size, *sample_shape[1:])).argsort(axis=0)[
            :POSITIONS_PER_SIGNATURE
        ]
        return cls(
            _random_odd_integers(rng, (2 * size, n_walks, 1)),
            positions,
            _random_odd_integers(rng, (*positions.shape, 1)),
        )

    @property
    def walks(self) -> int:
        return self.coins.shape[1]

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the CGK embeddings of each row of `windows`, with shape (step, walk, window)."""
        n_windows, size = windows.shape
        n_steps = len(self.coins)
        symbols = np.pad(
            windows, ((0, 0), (0, n_steps - size)), constant_values=PADDING
        ).ravel()
        pointers = np.tile(np.arange(n_windows) * n_steps, (self.walks, 1))
        embeddings = np.empty((n_steps, self.walks, n_windows), np.uint32)
        for multipliers, output in zip(self.coins, embeddings):
            symbols.take(pointers, out=output, mode="clip")
            pointers += output * multipliers >> 31
        return embeddings

    def signatures(self, windows: np.ndarray) -> np.ndarray:
        """Return hashes of the sampled positions, with shape (signature, window), computed in batches of a few MB."""
        walk_idx = np.arange(self.walks)
        stride = max(1, (1 << 20) // self.coins.size)
        samples = (
            self.embed(windows[i : i + stride])[self.places, walk_idx]
            for i in range(0, len(windows), stride)
        )
        hashes = [
            (sample * self.mixers + self.mixers).sum(axis=0, dtype=np.uint32)
            for sample in samples
        ]
        return np.concatenate(hashes, axis=-1).reshape(-1, len(windows))


def find_closest_span(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int, int]:
    """Return (edit distance, start, stop) for the span of `text` closest to `pattern`. Ties go to the earliest end."""
    distance, stop = _find_best_match_end(pattern, text)
    _, length = _find_best_match_end(pattern[::-1], text[:stop][::-1])
    return distance, stop - length, stop


def _find_best_match_end(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Return (edit distance, stop) for the best match using Myers' bit-parallel search (1999).

    `vp`/`vn` and `hp`/`hn` mark the positive/negative vertical and horizontal deltas in the edit distance matrix.
    """
    symbol_masks: dict[int, int] = {}
    for i, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << i
    high_bit = 1 << len(pattern) - 1
    full_mask = (1 << len(pattern)) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = (distance, 0)
    for stop, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0) | vn
        diag_zero = ((match_mask & vp) + vp ^ vp) | match_mask
        hp, hn = vn | ~(diag_zero | vp), vp & diag_zero
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        vp = (hn << 1 | ~(diag_zero | hp << 1)) & full_mask
        vn = hp << 1 & diag_zero & full_mask
        best = min(best, (distance, stop))
    return best


def _random_odd_integers(
    rng: np.random.Generator, shape: tuple[int, ...]
) -> np.ndarray:
    return rng.integers(1 << 32, size=shape, dtype=np.uint32) | 1
