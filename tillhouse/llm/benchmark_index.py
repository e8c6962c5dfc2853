"""An LSH index over a block of benchmark items, used to find text windows within a small word-level edit distance.

Items of similar length share a window size. Items longer than `MAX_WINDOW_WORDS` are indexed in segments because CGK
walks rarely stay aligned for long. If the full item matches at a given edit rate, so does at least one segment.
Candidates are always verified against the full item, even when only a segment was hashed.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.cgk import CgkHasher, find_closest_span

# Each size is about 20% larger than the previous one.
WINDOW_SIZES = (1, 2, 3, 4, 5, 6, 8, 10, 12, 14, 17, 20, 24, 29, 35, 42, 52)
MAX_WINDOW_WORDS = 64

# Thai, kana and Chinese characters are written without spaces, so each counts as a word.
_UNSPACED_SCRIPT_RANGES = "\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff"
_WORD = re.compile(rf"[^\W_{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]")
_OOV_SYMBOL = 0x9E3779B1
_RECALL_TRIALS = 1_000
_MAX_WALKS = 2_000
_WINDOW_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class MatchConfig:
    """Matching thresholds. A text matches an item if it has a span within `max_edit_rate` word edits per item word.

    Walks are added until recall reaches `target_recall` on synthetic copies with that many edits. Recall is higher for
    closer copies, and exact copies are always found. Items shorter than `min_item_words` do not count as leaks.
    """

    max_edit_rate: float = 0.2
    target_recall: float = 0.99
    min_item_words: int = 5

    def max_edits(self, n_words: int) -> int:
        return math.floor(self.max_edit_rate * n_words + 1e-9)


class Leak(NamedTuple):
    item_id: int | None
    first_word: int
    last_word: int
    edits: int


class _ItemSegment(NamedTuple):
    item: int
    offset: int
    symbols: list[int]


def tokenize_words(text: str | None) -> list[str]:
    """Split text into case-folded alphanumeric tokens."""
    return _WORD.findall((text or "").casefold())


class BenchmarkIndex:
    def __init__(
        self, items: Sequence[tuple[int | None, list[str]]], config: MatchConfig
    ):
        """Index (item_id, words) pairs, mapping each distinct word to a unique random 32-bit symbol."""
        rng = np.random.default_rng(0)
        vocabulary = sorted({word for _, words in items for word in words})
        even_symbols = 2 * (
            1 + rng.choice((1 << 31) - 1, len(vocabulary), replace=False)
        )
        self._symbols = dict(zip(vocabulary, even_symbols.tolist()))
        self._items = [
            (item_id, [self._symbols[word] for word in words])
            for item_id, words in items
        ]
        self._matching = config

        by_size = defaultdict(list)
        for item_idx, (_, symbols) in enumerate(self._items):
            n_segments = math.ceil(len(symbols) / MAX_WINDOW_WORDS)
            for start, stop in pairwise(
                len(symbols) * i // n_segments for i in range(n_segments + 1)
            ):
                size = max(size for size in WINDOW_SIZES if size <= stop - start)
                by_size[size].append(_ItemSegment(item_idx, start, symbols[start:stop]))
        self.tables = [
            _WindowTable(size, segments, config, rng)
            for size, segments in sorted(by_size.items())
        ]

        # Bigram prefilter: one bit per table, set at the hash of every word bigram in that table's windows.
        self._pair_bits = (16 * sum(len(words) for _, words in items) + 1).bit_length()
        self._known_pairs = np.zeros(1 << self._pair_bits, np.uint32)
        for bit, table in enumerate(self.tables):
            self._known_pairs[self._pair_hashes(table.windows)] |= 1 << bit

    def search(self, texts: list[str | None]) -> list[list[Leak]]:
        """For each text, return the best match for every benchmark item found in it."""
        oov = repeat(_OOV_SYMBOL)
        encoded = [
            np.fromiter(map(self._symbols.get, tokenize_words(text), oov), np.uint32)
            for text in texts
        ]
        # Padding separates texts and lets a window extend past a text that is missing an item's first or last words.
        padding = np.full(MAX_WINDOW_WORDS, _OOV_SYMBOL, np.uint32)
        stream = np.concatenate(
            [padding, *(chunk for symbols in encoded for chunk in (symbols, padding))]
        )
        ends = np.cumsum([len(padding) + len(symbols) for symbols in encoded])
        bigram_masks = self._known_pairs[self._pair_hashes(stream)]

        candidates = defaultdict(set)
        for bit, table in enumerate(self.tables):
            for start, seg in table.collisions(stream, bigram_masks & 1 << bit != 0):
                if (doc_idx := int(np.searchsorted(ends, start, "right"))) < len(texts):
                    candidates[doc_idx, seg.item].add(
                        start - int(ends[doc_idx]) + len(encoded[doc_idx]) - seg.offset
                    )

        leaks = [[] for _ in texts]
        for (doc_idx, item_idx), starts in sorted(candidates.items()):
            if leak := self._verify(item_idx, encoded[doc_idx], sorted(starts)):
                leaks[doc_idx].append(leak)
        return leaks

    def _verify(
        self, item_idx: int, text: np.ndarray, starts: list[int]
    ) -> Leak | None:
        item_id, symbols = self._items[item_idx]
        max_edits = self._matching.max_edits(len(symbols))
        margin = max_edits + min(len(symbols), MAX_WINDOW_WORDS)
        regions = []
        for start in starts:
            if not regions or start - margin > regions[-1][1]:
                regions.append([max(0, start - margin), 0])
            regions[-1][1] = start + len(symbols) + margin
        spans = (
            (low, find_closest_span(symbols, text[low:high].tolist()))
            for low, high in regions
        )
        edits, first, last = min(
            (edits, low + start, low + stop - 1) for low, (edits, start, stop) in spans
        )
        return Leak(item_id, first, last, edits) if edits <= max_edits else None

    def _pair_hashes(self, symbols: np.ndarray) -> np.ndarray:
        return (
            symbols[..., :-1] * np.uint32(_OOV_SYMBOL) + symbols[..., 1:]
            >> 32 - self._pair_bits
        )


class _WindowTable:
    """LSH signature table for all item segments that share a window size."""

    def __init__(
        self,
        size: int,
        segments: list[_ItemSegment],
        config: MatchConfig,
        rng: np.random.Generator,
    ):
        self.size, self._parts = size, segments
        self.windows = np.array([seg.symbols[:size] for seg in segments], np.uint32)
        # Each edit changes at most two word bigrams.
        self._min_known_pairs = (
            size - 1 - 2 * max(config.max_edits(len(seg.symbols)) for seg in segments)
        )
        self.hasher, self.recall = self._calibrate(config, rng)
        signatures = self.hasher.signatures(self.windows).ravel()
        order = signatures.argsort()
        self._signatures = signatures[order]
        self._owners = (order % len(segments)).astype(np.int32)

    def collisions(
        self, stream: np.ndarray, is_known_bigram: np.ndarray
    ) -> Iterator[tuple[int, _ItemSegment]]:
        """Yield (window start, segment) for each window that shares a signature with an indexed segment.

        All windows are considered, but those with too few known bigrams cannot match and are skipped before embedding.
        """
        windows = sliding_window_view(stream, self.size)
        prefix_sums = np.concatenate(
            [[0], np.cumsum(is_known_bigram, dtype=np.int32)], dtype=np.int32
        )
        candidates = np.flatnonzero(
            prefix_sums[self.size - 1 :] - prefix_sums[: len(windows)]
            >= self._min_known_pairs
        )
        for offset in range(0, len(candidates), _WINDOW_BATCH_SIZE):
            starts = candidates[offset : offset + _WINDOW_BATCH_SIZE]
            signatures = self.hasher.signatures(windows[starts]).ravel()
            left = np.searchsorted(self._signatures, signatures)
            hits = np.flatnonzero(
                self._signatures.take(left, mode="clip") == signatures
            )
            counts = (
                np.searchsorted(self._signatures, signatures[hits], "right")
                - left[hits]
            )
            entries = np.arange(counts.sum()) + np.repeat(
                left[hits] - counts.cumsum() + counts, counts
            )
            pairs = (
                np.repeat(starts[hits % len(starts)], counts) * len(self._parts)
                + self._owners[entries]
            )
            for pair in np.unique(pairs).tolist():
                start, segment_idx = divmod(pair, len(self._parts))
                yield start, self._parts[segment_idx]

    def _calibrate(
        self, config: MatchConfig, rng: np.random.Generator
    ) -> tuple[CgkHasher, float]:
        """Increase the walk count until the target recall is met on segment copies with the maximum allowed edits."""
        sample_idx = rng.integers(len(self._parts), size=_RECALL_TRIALS)
        copies = np.array(
            [self._edited(self._parts[i].symbols, config, rng) for i in sample_idx],
            np.uint32,
        )
        n_walks = 8
        while n_walks <= _MAX_WALKS:
            hasher = CgkHasher.draw(self.size, n_walks, rng)
            recall = (
                (
                    hasher.signatures(self.windows)[:, sample_idx]
                    == hasher.signatures(copies)
                )
                .any(axis=0)
                .mean()
            )
            if recall >= config.target_recall:
                return hasher, float(recall)
            n_walks += n_walks // 2
        raise ValueError(
            f"{_MAX_WALKS} walks do not reach the target recall; lower it or the edit rate"
        )

    def _edited(
        self, symbols: list[int], config: MatchConfig, rng: np.random.Generator
    ) -> list[int]:
        """Apply random insertions, deletions and substitutions to a copy of `symbols` and return its first window."""
        edited = list(symbols)
        for relative_pos, edit_type in rng.random(
            (config.max_edits(len(symbols)), 2)
        ).tolist():
            pos = int(relative_pos * len(edited))
            n_deleted = edit_type < 2 / 3
            n_inserted = edit_type > 1 / 3
            edited[pos : pos + n_deleted] = [_OOV_SYMBOL] * n_inserted
        return (edited + [_OOV_SYMBOL] * self.size)[: self.size]
