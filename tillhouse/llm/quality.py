"""Quality rules by distribution divergence. Built-in functions only.

Prose in one language has a steady mix of letters, spaces and punctuation, and uses its commonest words at steady
rates. Symbol noise, shouting, tables and keyword lists do not. Each document's two histograms are compared with
those of its language by Jensen-Shannon distance, which runs from 0 (alike) to 1 (nothing in common).
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    desc,
    explode,
    inline,
    lit,
    log2,
    posexplode,
    row_number,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tillhouse.llm import text_statistics as statistics
from tillhouse.llm.expressions import let, text_or_empty
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize

# Shares are summed as whole millionths, so that a reference does not depend on the order of the rows.
_MILLION = 1_000_000


@dataclass(frozen=True)
class QualityThresholds:
    """What a document must meet to be kept.

    A short text strays from its reference by chance. So each distance limit is widened by `noise_allowance` times
    the divergence that sampling alone would give, and no distance is taken from fewer than `min_observations`
    characters or words, or against a reference of fewer than `min_reference_docs` documents.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.25
    max_word_distance: float = 0.15
    noise_allowance: float = 2.0
    min_observations: int = 30
    min_reference_docs: int = 10
    common_words: int = 24

    def __post_init__(self):
        if self.common_words > statistics.MAX_COMMON_WORDS:
            raise ValueError(
                f"a word histogram has at most {statistics.MAX_COMMON_WORDS} common words"
            )


def assess_quality(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """One row per row of `docs` (`doc_id`, `text`, `lang`) with its counts, distances and verdict.

    The counts are `n_words`, `word_chars`, `n_symbols`, `n_dup_lines` and `n_repeat_words`. `base_failed` marks texts
    that are too short or too repetitive. `char_distance` and `word_distance` are null where a guard withholds them,
    and then do not count against the document. `kept` is true if no rule fails; else `reason` names the first.

    The references are learned from all of `docs`: a language's commonest words, then the mean of its distinct
    histograms, taken a second time without the outliers of the first. Documents without a language form a group of
    their own, which is judged on characters only. A null or empty text has no words and fails as too short. Texts
    are measured in full, repeated rows get the same result each, ties among common words go by spelling, and other
    columns are ignored.
    """
    texts = docs.select(
        "doc_id", text_or_empty().alias("text"), text_or_empty("lang").alias("lang")
    )
    profiles = materialize(
        _profile_documents(
            texts, _find_common_words(texts, limits.common_words), limits
        ),
        "text-profiles",
    )
    scored = profiles
    for kind, limit in (
        ("char", limits.max_char_distance),
        ("word", limits.max_word_distance),
    ):
        histogram = col(f"{kind}_histogram")
        references = _build_reference_histograms(
            profiles.filter(~col("base_failed")), histogram, limit, limits
        )
        distance = _distance_to_reference(histogram, limits)
        scored = (
            skew_join(scored, references, ["lang"], "left", like=profiles)
            .withColumn(f"{kind}_distance", distance)
            .withColumn(
                f"{kind}_diverges",
                col(f"{kind}_distance")
                > _adjust_limit_for_noise(limit, histogram, limits),
            )
            .drop("reference")
        )
    reason = (
        when(col("n_words") < limits.min_words, "too_short")
        .when(col("base_failed"), "repetitive")
        .when(col("char_diverges"), "character_mix")
        .when(col("word_diverges"), "word_mix")
    )
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select(
        "doc_id",
        *(col(name).cast("long") for name in counts),
        "base_failed",
        reason.isNull().alias("kept"),
        "char_distance",
        "word_distance",
        reason.alias("reason"),
    )


def jensen_shannon_distance(counts: Column, other_counts: Column) -> Column:
    """The distance, in base 2, between two histograms over the same bins; null if either is empty."""

    def term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(p)

    terms = zip_with(
        _normalize_histogram(counts),
        _normalize_histogram(other_counts),
        lambda p, q: (term(p, q) + term(q, p)) / 2,
    )
    return sqrt(F.abs(_array_sum(terms)))


def _find_common_words(texts: DataFrame, count: int) -> DataFrame:
    words = texts.filter("lang <> ''").select(
        "lang", explode(statistics.split_words(col("text"))).alias("word")
    )
    frequencies = words.groupBy("lang", "word").count()
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    commonest = frequencies.withColumn("rank", rank).filter(col("rank") <= count)
    by_rank = sort_array(collect_list(struct("rank", "word")))["word"]
    return materialize(
        commonest.groupBy("lang").agg(by_rank.alias("common")), "common-words"
    )


def _profile_documents(
    texts: DataFrame, common_words: DataFrame, limits: QualityThresholds
) -> DataFrame:
    text = col("text")

    def measure(words: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            statistics.count_duplicate_lines(text).alias("n_dup_lines"),
            statistics.count_repeated_words(words).cast("long").alias("n_repeat_words"),
            statistics.character_histogram(text, words).alias("char_histogram"),
            statistics.word_histogram(words, col("common")).alias("word_histogram"),
        )

    # The words stay inside one expression. As a column they would be packed, and unpacked again at every use.
    measures = inline(array(let(statistics.split_words(text), measure)))
    characters = col("char_histogram")
    counted = (
        skew_join(texts, common_words, ["lang"], "left")
        .select("doc_id", "lang", measures)
        .withColumn(
            "word_chars",
            _array_sum(characters) - statistics.class_count(characters, "space"),
        )
        .withColumn("n_symbols", statistics.class_count(characters, "symbol"))
    )
    repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * col(
        "n_words"
    )
    return counted.withColumn(
        "base_failed", (col("n_words") < limits.min_words) | repetitive
    )


def _build_reference_histograms(
    profiles: DataFrame, histogram: Column, limit: float, limits: QualityThresholds
) -> DataFrame:
    """Per language, the `reference` histogram. Copies count once, so a flood of one page cannot become the norm."""
    counts = col("counts")
    examples = profiles.select("lang", histogram.alias("counts")).filter(
        _array_sum(counts) >= limits.min_observations
    )
    examples = materialize(examples.distinct(), "histograms")
    compared = skew_join(examples, _average_distributions(examples, limits), ["lang"])
    typical = compared.filter(
        _distance_to_reference(counts, limits)
        <= _adjust_limit_for_noise(limit, counts, limits)
    )
    return _average_distributions(typical, limits)


def _average_distributions(examples: DataFrame, limits: QualityThresholds) -> DataFrame:
    shares = examples.select(
        "lang", posexplode(_normalize_histogram(col("counts"))).alias("bin", "share")
    )
    bins = shares.groupBy("lang", "bin").agg(
        F.sum((col("share") * _MILLION).cast("long")).alias("weight"),
        F.count("*").alias("n_docs"),
    )
    in_order = sort_array(collect_list(struct("bin", "weight")))["weight"]
    supported = bins.filter(col("n_docs") >= limits.min_reference_docs)
    return materialize(
        supported.groupBy("lang").agg(in_order.alias("reference")), "references"
    )


def _distance_to_reference(counts: Column, limits: QualityThresholds) -> Column:
    return when(
        _array_sum(counts) >= limits.min_observations,
        jensen_shannon_distance(counts, col("reference")),
    )


def _adjust_limit_for_noise(
    limit: float, counts: Column, limits: QualityThresholds
) -> Column:
    """n draws from a distribution over k bins diverge from it by about (k - 1) / (8 n ln 2) bits."""
    chance = try_divide(size(counts) - 1, 8 * math.log(2) * _array_sum(counts))
    return sqrt(limit**2 + limits.noise_allowance * chance)


def _normalize_histogram(counts: Column) -> Column:
    return let(
        _array_sum(counts),
        lambda total: transform(counts, lambda count: try_divide(count, total)),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)
