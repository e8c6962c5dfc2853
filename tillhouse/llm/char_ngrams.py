"""TF-IDF vectors of character n-grams. Each n-gram is encoded as a unique integer, so features never collide."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frequent import top_k_by_frequency
from tillhouse.llm.tasks import slice_batches

# Three 21-bit code points fit in a 64-bit integer.
LONGEST_NGRAM, _CODE_BITS = 3, 21
_BLOCK_CHARS = 1 << 18
# Every text is padded with spaces, so the document frequency of a space is the number of texts.
_SPACE = ord(" ") + 1


class SparseVector(NamedTuple):
    indices: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class NgramVocabulary:
    """Sorted n-gram codes and their inverse document frequencies."""

    codes: np.ndarray
    idf: np.ndarray
    unseen_idf: float

    def vector(self, text: str) -> SparseVector:
        """Return the normalized TF-IDF vector of `text`.

        Out-of-vocabulary n-grams count towards the L2 norm, so text in an unseen script gets a low-magnitude vector.
        """
        codes, counts = count_ngrams(text)
        indices = np.searchsorted(self.codes, codes) % len(self.codes)
        in_vocab = self.codes[indices] == codes
        values = (1 + np.log(counts)) * np.where(
            in_vocab, self.idf[indices], self.unseen_idf
        )
        return SparseVector(
            indices[in_vocab], values[in_vocab] / math.sqrt(np.square(values).sum())
        )


def fit_vocabulary(texts: DataFrame, max_features: int) -> NgramVocabulary:
    """Fit on all rows of a non-null `text` column, keeping the top n-grams by document frequency, then by code."""
    counts = texts.select("text").mapInArrow(
        _document_frequencies, "code bigint, n_docs bigint"
    )
    totals = counts.groupBy("code").agg(F.sum("n_docs").alias("frequency"))
    top_ngrams = (
        top_k_by_frequency(totals, "code", max_features).toArrow().sort_by("code")
    )
    codes, n_docs = (top_ngrams[name].to_numpy() for name in ("code", "frequency"))
    if not len(codes):
        codes, n_docs = np.array([_SPACE]), np.array([0])
    unseen_idf = 1 + math.log(1 + n_docs.max())
    return NgramVocabulary(codes, unseen_idf - np.log1p(n_docs), unseen_idf)


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted codes and counts of all 1- to 3-grams in the lowercased text."""
    padded = f" {text.lower()} ".replace("\n", " ")
    blocks = (
        padded[i : i + _BLOCK_CHARS + LONGEST_NGRAM - 1]
        for i in range(0, len(padded), _BLOCK_CHARS)
    )
    return reduce(_merge_counts, map(_count_block, blocks))


def _count_block(block: str) -> tuple[np.ndarray, np.ndarray]:
    char_codes = np.frombuffer(block.encode("utf-32-le"), np.int32).astype(np.int64) + 1
    ngram_codes = [char_codes]
    for n in range(1, LONGEST_NGRAM):
        ngram_codes.append(ngram_codes[-1][:-1] << _CODE_BITS | char_codes[n:])
    return np.unique(
        np.concatenate([codes[:_BLOCK_CHARS] for codes in ngram_codes]),
        return_counts=True,
    )


def _merge_counts(
    *counted: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    codes, counts = map(np.concatenate, zip(*counted))
    unique_codes, inverse = np.unique(codes, return_inverse=True)
    return unique_codes, np.bincount(inverse, counts)


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        codes = np.concatenate(
            [count_ngrams(text)[0] for text in batch["text"].to_pylist()]
        )
        yield pa.record_batch(
            list(np.unique(codes, return_counts=True)), ["code", "n_docs"]
        )
