"""License detection by n-gram matching and diagonal voting, using only built-in Spark functions.

Each word n-gram in a text is hashed and joined to the template n-grams on that hash. A match votes for its
diagonal: its position in the text minus its position in the template. All matches of a verbatim copy fall on one
diagonal, and each inserted or deleted word shifts later matches to an adjacent one. The diagonals around a peak are
therefore merged, and the span they cover is verified by comparing the actual words.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tillhouse.llm.expressions import text_or_empty
from tillhouse.llm.license_templates import TEMPLATES, Template
from tillhouse.sources.scratch import materialize

# The templates are broadcast. This limit allows for several hundred full license texts.
MAX_TEMPLATE_CHARS = 5_000_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = 3,
    max_drift: int = 8,
) -> DataFrame:
    """Return one row per row of `docs`, with `doc_id`, `n_words`, and the `spans` that match a template, in text order.

    A span has `first_word` and `last_word` (zero-based), the `template` index in `templates`, its `label`, and a
    `similarity`: the number of aligned words divided by the length of the template or the span, whichever is longer.
    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Templates shorter than
    `ngram_size` words are hashed whole. A fuzzy match may deviate from its best diagonal by up to `max_drift` words in
    either direction. Every occurrence of an exact phrase is reported, including overlapping ones.

    A null or empty text has no words and no spans. Each row is scanned independently and in full, regardless of its
    id, so duplicate rows produce duplicate results. Other columns are ignored.

    The texts are read once and never shuffled; only the matches are.
    """
    ngrams = _build_template_ngrams(docs.sparkSession, templates, ngram_size)
    ngram_sizes = sorted(
        {ngram_size, *ngrams.agg(collect_set(F.size("expected"))).first()[0]}
    )
    matches = materialize(
        _find_ngram_matches(docs, ngrams, ngram_sizes), "license-hits"
    )
    spans = _verify(
        _merge_diagonals(matches.filter(col("template").isNotNull()), max_drift)
    )
    spans_by_row = spans.groupBy("row").agg(
        sort_array(collect_list("span")).alias("spans")
    )
    rows = matches.filter("position = 0").select("row", "doc_id", "n_words").distinct()
    empty_spans = array().cast(spans_by_row.schema["spans"].dataType)
    return rows.join(spans_by_row, "row", "left").select(
        "doc_id", "n_words", coalesce("spans", empty_spans).alias("spans")
    )


def _tokenize(text: Column) -> Column:
    # Java's regex engine matches named character classes many times faster than a negated list of ranges.
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(r"[\p{Alnum}\P{ASCII}]+"), 0)


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    """Return one row per template n-gram, with its words (`expected`), hash (`gram`) and template offset (`place`)."""
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates have over {MAX_TEMPLATE_CHARS} characters; scan for them in several runs"
        )
    template_array = array(*(struct(*map(lit, template)) for template in templates))
    rows = (
        spark.range(1)
        .select(posexplode(template_array))
        .select("pos", "col.*")
        .toDF("number", *Template._fields)
    )
    n_words = F.size("words")
    size = least(F.size("words"), lit(ngram_size))
    template = struct("number", "label", n_words.alias("n_words"), "min_similarity")
    return (
        rows.withColumn("words", _tokenize(col("text")))
        .filter(n_words > 0)
        .withColumn("place", explode(sequence(lit(0), n_words - size)))
        .select(
            "place",
            template.alias("template"),
            F.slice("words", col("place") + 1, size).alias("expected"),
        )
        # xxhash64 skips nulls, so the hash of a shorter n-gram depends only on its words.
        .withColumn(
            "gram", xxhash64(*(get("expected", offset) for offset in range(ngram_size)))
        )
    )


def _find_ngram_matches(
    docs: DataFrame, ngrams: DataFrame, ngram_sizes: Sequence[int]
) -> DataFrame:
    """Return the n-grams whose hash matches a template n-gram, with their words, plus position 0 of every input row."""
    tokenized = docs.select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        _tokenize(text_or_empty()).alias("words"),
    )
    last_position = greatest(F.size("words") - 1, lit(0))
    positions = tokenized.withColumn(
        "position", explode(sequence(lit(0), last_position))
    )
    words = [
        get("words", col("position") + offset) for offset in range(ngram_sizes[-1])
    ]
    hashed = positions.select(
        "*",
        posexplode(array(*(xxhash64(*words[:n]) for n in ngram_sizes))).alias(
            "k", "hash"
        ),
    )
    join_condition = (col("hash") == col("gram")) & (
        lit(list(ngram_sizes))[col("k")] == F.size("expected")
    )
    return (
        hashed.join(broadcast(ngrams), join_condition, "left")
        .filter(col("gram").isNotNull() | (col("position") == 0))
        .select(
            "row",
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            "position",
            "place",
            "template",
            "expected",
            F.slice("words", col("position") + 1, array_size("expected")).alias(
                "found"
            ),
        )
    )


def _merge_diagonals(matches: DataFrame, max_drift: int) -> DataFrame:
    """Group votes into candidate spans: one per diagonal for exact phrases, else one per peak and its neighbours."""
    diagonals = matches.groupBy(
        "row", "template", (col("position") - col("place")).alias("diagonal")
    ).agg(collect_list(struct("position", "place", "expected", "found")).alias("votes"))
    drift_window = (
        Window.partitionBy("row", "template.number")
        .orderBy("diagonal")
        .rangeBetween(-max_drift, max_drift)
    )
    rank_key = struct(
        F.size("votes").alias("votes"), (-col("diagonal")).alias("earliness")
    )
    is_exact = col("template.min_similarity") >= 1
    merged = diagonals.select(
        "row",
        "template",
        "diagonal",
        (is_exact | (rank_key == F.max(rank_key).over(drift_window))).alias("is_peak"),
        when(is_exact, col("votes"))
        .otherwise(flatten(collect_list("votes").over(drift_window)))
        .alias("votes"),
    )
    return merged.filter("is_peak")


def _verify(candidates: DataFrame) -> DataFrame:
    """Return the candidate spans whose in-order word alignment reaches the template's `min_similarity`."""
    aligned = candidates.select(
        "row", "template", inline(array(_align(col("votes"), col("diagonal"))))
    )
    similarity = col("n_aligned") / greatest(
        "template.n_words", col("last_word") - col("first_word") + 1
    )
    span = struct(
        col("first_word").cast("long").alias("first_word"),
        col("last_word").cast("long").alias("last_word"),
        col("template.number").alias("template"),
        "template.label",
        similarity.alias("similarity"),
    )
    return aligned.filter(similarity >= col("template.min_similarity")).select(
        "row", span.alias("span")
    )


def _align(votes: Column, peak_diagonal: Column) -> Column:
    """Greedily align template words to equal text words in order, preferring those closest to the peak diagonal."""

    def match_words(vote: Column) -> Column:
        pairs = transform(
            vote["expected"],
            lambda word, offset: when(
                word == get(vote["found"], offset),
                struct(
                    (vote["place"] + offset).alias("place"),
                    F.abs(vote["position"] - vote["place"] - peak_diagonal).alias(
                        "drift"
                    ),
                    (vote["position"] + offset).alias("position"),
                ),
            ),
        )
        return array_compact(pairs)

    def build_alignment(
        n_aligned: Column, template_offset: Column, first: Column, last: Column
    ) -> Column:
        return struct(
            n_aligned.alias("n_aligned"),
            template_offset.alias("place"),
            first.alias("first_word"),
            last.alias("last_word"),
        )

    def extend_alignment(acc: Column, pair: Column) -> Column:
        first = when(acc["n_aligned"] > 0, acc["first_word"]).otherwise(
            pair["position"]
        )
        in_order = (pair["place"] > acc["place"]) & (
            pair["position"] > acc["last_word"]
        )
        extended = build_alignment(
            acc["n_aligned"] + 1, pair["place"], first, pair["position"]
        )
        return when(in_order, extended).otherwise(acc)

    empty_alignment = build_alignment(lit(0), lit(-1), lit(-1), lit(-1))
    return aggregate(
        sort_array(flatten(transform(votes, match_words))),
        empty_alignment,
        extend_alignment,
    )
