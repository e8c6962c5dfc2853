"""Compute exact token counts by encoding each distinct pre-token once instead of encoding full texts."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from tillhouse.llm.expressions import text_or_empty
from tillhouse.llm.frequent import top_k_by_frequency
from tillhouse.llm.pre_tokens import PreTokenizer, load_pre_tokenizer
from tillhouse.llm.tasks import slice_batches, make_batch_udf
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize

# These only affect whether a pre-token is broadcast or shuffled, never the resulting counts.
_SAMPLE_FRACTION = 0.1
_MAX_FREQUENT_BYTES = 64

_PARTIAL_COUNTS_SCHEMA = "doc_id bigint, n_bytes bigint, frequent_tokens bigint, rare array<struct<pre_token: string, frequency: bigint>>"


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, max_frequent: int = 200_000
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` (excluding BOS and EOS tokens) for each row of `docs`.

    A document's count is the sum of frequency times piece count over its distinct pre-tokens. Piece counts are joined
    in two ways. Up to `max_frequent` short, frequent pre-tokens are broadcast, so hot keys are aggregated map-side.
    The rest are shuffle-joined to a deduplicated lookup table.

    Null or empty text has 0 bytes and 0 tokens. Text is never truncated. Rows are counted independently, even if
    they share an id, and other columns are ignored.
    """
    tokenizer = load_pre_tokenizer(tokenizer_path)
    n_pieces = make_batch_udf(tokenizer.count_pieces, "bigint")("pre_token").alias(
        "n_pieces"
    )
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))

    frequent = (
        _find_frequent_pre_tokens(texts, tokenizer, max_frequent)
        .select("pre_token", n_pieces)
        .toArrow()
    )
    partial_counts = texts.mapInArrow(
        partial(_compute_partial_counts, tokenizer, frequent), _PARTIAL_COUNTS_SCHEMA
    )
    partial_counts = materialize(
        partial_counts.withColumn("row", monotonically_increasing_id()),
        "pre-token-tallies",
    )

    rare = partial_counts.select("row", inline("rare"))
    rare_pieces = materialize(
        rare.select("pre_token").distinct().select("pre_token", n_pieces),
        "rare-pre-tokens",
    )
    rare_tokens = (
        skew_join(rare, rare_pieces, ["pre_token"])
        .groupBy("row")
        .agg(F.sum(col("frequency") * col("n_pieces")).alias("rare_tokens"))
    )
    n_tokens = col("frequent_tokens") + coalesce("rare_tokens", lit(0))
    return partial_counts.join(rare_tokens, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _find_frequent_pre_tokens(
    texts: DataFrame, tokenizer: PreTokenizer, limit: int
) -> DataFrame:
    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            counts = tokenizer.split(batch["text"].to_pylist()).values.value_counts()
            yield pa.record_batch(counts.flatten(), ["pre_token", "frequency"])

    sample = texts.sample(_SAMPLE_FRACTION, seed=0).mapInArrow(
        count_pre_tokens, "pre_token string, frequency bigint"
    )
    short_pre_tokens = sample.filter(octet_length("pre_token") <= _MAX_FREQUENT_BYTES)
    totals = (
        short_pre_tokens.groupBy("pre_token")
        .agg(F.sum("frequency").alias("frequency"))
        .filter("frequency > 1")
    )
    return top_k_by_frequency(totals, "pre_token", limit)


def _compute_partial_counts(
    tokenizer: PreTokenizer, frequent: pa.Table, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token count from frequent pre-tokens, along with the frequency of each rare pre-token."""
    piece_counts = dict(
        zip(frequent["pre_token"].to_pylist(), frequent["n_pieces"].to_pylist())
    )
    for batch in slice_batches(batches):
        pre_tokens = tokenizer.split(batch["text"].to_pylist())
        encoded = pre_tokens.values.dictionary_encode()
        vocab = encoded.dictionary
        pairs = (
            pre_tokens.value_parent_indices().to_numpy() << 32
            | encoded.indices.to_numpy()
        )
        pairs, frequency = np.unique(pairs, return_counts=True)
        row_indices = pairs >> 32
        codes = pairs & 0xFFFFFFFF

        n_pieces = np.array(
            [
                piece_counts.get(token, -1)
                for token in vocab.to_numpy(zero_copy_only=False)
            ],
            int,
        )[codes]
        is_rare = n_pieces < 0
        frequent_tokens = np.bincount(
            row_indices, frequency * n_pieces * ~is_rare, len(batch)
        ).astype(np.int64)
        rare = pa.ListArray.from_arrays(
            np.searchsorted(row_indices[is_rare], np.arange(len(batch) + 1)),
            pa.StructArray.from_arrays(
                [vocab.take(codes[is_rare]), frequency[is_rare]],
                ["pre_token", "frequency"],
            ),
        )
        n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": n_bytes,
                "frequent_tokens": frequent_tokens,
                "rare": rare,
            }
        )
