"""Detect benchmark contamination in a corpus, including fuzzy matches with word-level edits.

Item-sized windows of every text are embedded by CGK walks, looked up by bit-sampling LSH, and verified by exact edit
distance. The benchmark is sent to executors in bounded-size blocks, each requiring one pass over the corpus.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    lit,
    regexp_count,
    sha2,
    size,
    sort_array,
    split,
    struct,
)

from tillhouse.llm.benchmark_index import BenchmarkIndex, MatchConfig, tokenize_words
from tillhouse.llm.expressions import text_or_empty
from tillhouse.llm.tasks import make_batch_udf
from tillhouse.operators.joins import skew_join, union_all
from tillhouse.sources.scratch import materialize

# A block's index uses about 300 bytes per word.
BLOCK_WORDS = 250_000

_LEAKS_SCHEMA = (
    "array<struct<item_id: bigint, first_word: int, last_word: int, edits: int>>"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and the per-item `leaks` for each row of `docs`.

    `benchmark` has `item_id` and `text` columns. A leak is an item's best match in the document, with zero-based
    `first_word` and `last_word` and the number of `edits`. Ties go to the earliest match. Matching ignores case,
    punctuation and whitespace. Null and empty texts on either side never match. Duplicate documents produce duplicate
    results, duplicate items are reported once, and other columns are ignored.
    """
    results = _with_leaks(docs.select("doc_id", "text"), benchmark, config, block_words)
    return results.select(
        "row.doc_id", (size("leaks") > 0).alias("contaminated"), "leaks"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Drop the rows of `docs` that `find_leaks` flags as contaminated, leaving the rest unchanged."""
    return (
        _with_leaks(docs, benchmark, config, block_words)
        .filter(size("leaks") == 0)
        .select("row.*")
    )


def with_long_lines(benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Add each line of at least `min_words` words as an item with the same id, to match texts with missing lines."""
    items = benchmark.select("item_id", "text")
    lines = items.withColumn("text", explode(split("text", "\n")))
    return items.union(lines.filter(regexp_count("text", lit(r"\S+")) >= min_words))


def _with_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, block_words: int
) -> DataFrame:
    """Return (row, leaks) per document. The last block is searched lazily, so a single block needs no shuffle."""

    def search_block(block: list) -> Column:
        return make_batch_udf(BenchmarkIndex(block, config).search, _LEAKS_SCHEMA)(
            "text"
        ).alias("leaks")

    digest = sha2(text_or_empty(), 256).alias("digest")
    blocks = _iter_benchmark_blocks(benchmark, config.min_item_words, block_words)
    block, matches = next(blocks), []
    for next_block in blocks:
        matches.append(
            materialize(
                docs.select(digest, search_block(block)).filter(size("leaks") > 0),
                "leaks",
            )
        )
        block = next_block
    df = docs.select(struct("*").alias("row"), digest, search_block(block))
    leaks = col("leaks")
    if matches:
        prior = (
            union_all(matches)
            .distinct()
            .groupBy("digest")
            .agg(flatten(collect_list("leaks")).alias("earlier"))
        )
        df = skew_join(
            df,
            materialize(prior, "leaks"),
            ["digest"],
            "left",
            like=docs.select(digest, "text"),
        )
        leaks = coalesce(concat("earlier", leaks), leaks)
    return df.select("row", sort_array(array_distinct(leaks)).alias("leaks"))


def _iter_benchmark_blocks(
    benchmark: DataFrame, min_item_words: int, block_words: int
) -> Iterator[list]:
    """Yield blocks of (item_id, words) pairs in deterministic order.

    A block holds at most `block_words` words, or one oversized item. Always yields at least one block, possibly empty.
    """
    block, n_words = [], 0
    for item_id, text in (
        benchmark.select("item_id", "text")
        .distinct()
        .orderBy("item_id", "text")
        .toLocalIterator()
    ):
        if len(words := tokenize_words(text)) < max(min_item_words, 1):
            continue
        if block and n_words + len(words) > block_words:
            yield block
            block, n_words = [], 0
        block.append((item_id, words))
        n_words += len(words)
    yield block
