"""MinHash signatures of word shingles, with sequential Bayesian pruning (Satuluri and Parthasarathy, 2012)."""

import math
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate

import numpy as np
from xxhash import xxh3_64_intdigest

HASH_BYTES = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH over `shingle_words`-word shingles, with a Jaccard similarity threshold of `min_percent`.

    A pair exactly at the threshold shares no band with a probability of at most `miss_probability`. The Bayesian test
    compares `batch_hashes` hashes at a time, and prunes a pair only when the posterior probability that it meets the
    threshold is within the same bound. Both false negative rates fall steeply for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 75
    miss_probability: float = 1e-6
    band_hashes: int = 4
    batch_hashes: int = 32

    @cached_property
    def bands(self) -> int:
        band_match_prob = (self.min_percent / 100) ** self.band_hashes
        return (
            1
            if band_match_prob >= 1
            else math.ceil(
                math.log(self.miss_probability) / math.log1p(-band_match_prob)
            )
        )

    @property
    def n_hashes(self) -> int:
        return self.bands * self.band_hashes

    def shingles(self, text: bytes) -> frozenset[bytes]:
        """Return word shingles, lowercasing A-Z and splitting on ASCII whitespace. Too few words yield one shingle."""
        words = text.lower().split()
        width = min(self.shingle_words, len(words))
        return frozenset(
            map(b" ".join, zip(*(words[offset:] for offset in range(width))))
        )

    def are_similar(self, first: frozenset, second: frozenset) -> bool:
        n_shared = len(first & second)
        return n_shared > 0 and 100 * n_shared >= self.min_percent * (
            len(first) + len(second) - n_shared
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Compute the distinct 64-bit shingle hashes without building the shingles themselves."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.zeros(width and len(word_hashes) - width + 1, np.uint64)
        for offset in range(width):
            hashes = (
                hashes ^ word_hashes[offset : offset + len(hashes)]
            ) * _HASH_MULTIPLIER
        hashes.sort()
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]).view(
            np.int64
        )

    def sketch(self, text: bytes) -> tuple[int, bytes | None]:
        """Return the number of distinct shingles and their MinHash signature (None if there are no shingles)."""
        keys = (self.shingle_hashes(text) >> 32).astype(np.uint32) | 1
        batches = (
            keys[start : start + _SHINGLE_BATCH_SIZE]
            for start in range(0, len(keys), _SHINGLE_BATCH_SIZE)
        )
        minima = [
            np.multiply.outer(self._permutations, batch).min(axis=1)
            for batch in batches
        ]
        return len(keys), reduce(np.minimum, minima).tobytes() if minima else None

    def survivors(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the `pairs` (row indices into `signatures`) that pass the pruning test after every batch of hashes."""
        matches, n_compared = np.zeros(len(pairs), int), 0
        for stop, required_matches in self.min_matches.items():
            batch = signatures[:, n_compared:stop]
            matches += (batch[pairs[:, 0]] == batch[pairs[:, 1]]).sum(axis=1)
            keep_mask = matches >= required_matches
            pairs = pairs[keep_mask]
            matches = matches[keep_mask]
            n_compared = stop
            if not len(pairs):
                break
        return pairs

    @cached_property
    def min_matches(self) -> dict[int, int]:
        """Map each number of hashes compared to the minimum matches a pair needs to avoid being pruned.

        Under a uniform prior, the posterior of the similarity after m matches out of n is Beta(m + 1, n - m + 1). Its
        mass above the threshold t equals the probability of at most m successes in n + 1 trials with success rate t.
        """
        hash_counts = [
            *range(self.batch_hashes, self.n_hashes, self.batch_hashes),
            self.n_hashes,
        ]
        t = self.min_percent / 100
        error_bound = self.miss_probability / len(hash_counts)

        def compute_min_matches(n: int) -> int:
            cdf = accumulate(
                math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n)
            )
            return sum(mass < error_bound for mass in cdf)

        return {n: compute_min_matches(n) for n in hash_counts}

    @cached_property
    def _permutations(self) -> np.ndarray:
        """Generate one random odd multiplier per hash. Multiplying by an odd number permutes the 32-bit keys."""
        return (
            np.random.default_rng(0).integers(
                1 << 32, size=self.n_hashes, dtype=np.uint32
            )
            | 1
        )
