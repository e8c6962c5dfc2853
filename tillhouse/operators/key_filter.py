"""Filter a large table to the rows that may match a batch's keys, without shuffling that table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_get, broadcast, col, expr, shiftright, xxhash64

# Maximum bitmap size in 64-bit words, regardless of batch size. Only non-zero words are broadcast.
BITMAP_WORDS = 1 << 21


@dataclass(frozen=True)
class KeyFilter:
    """A broadcast bitmap of key hashes (a single-hash Bloom filter). Null is treated as a regular key.

    There are no false negatives. The false positive rate is about 0.75% per million keys in the filter.
    """

    key: str
    bitmap: DataFrame

    @classmethod
    def of(cls, batch: DataFrame, key: str) -> KeyFilter:
        words = batch.select(
            _word_index(key).alias("_word"), _bit_index(key).alias("_bit")
        ).groupBy("_word")
        return cls(
            key, broadcast(words.agg(expr("bit_or(shiftleft(1L, _bit)) AS _bits")))
        )

    def touched(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key matches the filter, including false positives."""
        return df.join(self.bitmap, self._is_set, "left_semi")

    def untouched(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter, the complement of `touched`."""
        return df.join(self.bitmap, self._is_set, "left_anti")

    @property
    def _is_set(self) -> Column:
        return (_word_index(self.key) == col("_word")) & (
            bit_get("_bits", _bit_index(self.key)) == 1
        )


def split_by_key_uniqueness(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with guaranteed unique keys and possible duplicates. Rows with the same key stay together.

    Only key hashes are shuffled. `df` is read three times, so it should be materialised.
    """
    hashed = df.withColumn("_key", xxhash64(*keys))
    duplicate_filter = KeyFilter.of(
        hashed.groupBy("_key").count().filter(col("count") > 1), "_key"
    )
    return duplicate_filter.untouched(hashed).drop("_key"), duplicate_filter.touched(
        hashed
    ).drop("_key")


def _word_index(key: str) -> Column:
    return shiftright(xxhash64(key), 6).bitwiseAND(BITMAP_WORDS - 1)


def _bit_index(key: str) -> Column:
    return xxhash64(key).bitwiseAND(63).cast("int")
