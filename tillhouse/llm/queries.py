"""Queries that run each operator with its production settings on the Parquet tables in a corpus folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from tillhouse.llm.decontamination import find_leaks
from tillhouse.llm.expressions import text_or_empty
from tillhouse.llm.html_extraction import extract_main_text, fit_weights
from tillhouse.llm.language_id import identify_languages, train_language_model
from tillhouse.llm.license_templates import FAMILY_NAMES, TEMPLATES
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.line_dedup import remove_repeated_chunks
from tillhouse.llm.near_dedup import near_duplicate_groups
from tillhouse.llm.piece_codec import decode_documents, encode_documents
from tillhouse.llm.quality import assess_quality
from tillhouse.llm.token_counts import count_tokens

CONTEXT_TOKENS = 4_096


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate runs of lines across the corpus, keeping the first occurrence."""
    return remove_repeated_chunks(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and its probability. The 20% `held_out` split is excluded from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = train_language_model(docs.filter(~is_held_out))
    flagged_docs = docs.select(
        "doc_id", coalesce(is_held_out, lit(False)).alias("held_out"), "text"
    )
    return identify_languages(flagged_docs, model).drop("text")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed `CONTEXT_TOKENS`."""
    counts = count_tokens(read_table(spark, folder, "documents"))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses that each document mentions or quotes.

    `n_base`, `first_word`, `last_word` and `base_labels` describe mentions of the four common license families.
    `labels` also includes all other templates, and `score` is the highest similarity, or 0 if nothing matches.
    """

    def join_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    spans = col("spans")
    family_spans = F.filter(
        spans,
        lambda span: span["template"].isin(
            [TEMPLATES.index(name) for name in FAMILY_NAMES]
        ),
    )
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        size(family_spans).cast("long").alias("n_base"),
        array_min(family_spans["first_word"]).alias("first_word"),
        array_max(family_spans["first_word"]).alias("last_word"),
        join_labels(family_spans).alias("base_labels"),
        join_labels(spans).alias("labels"),
        coalesce(array_max(spans["similarity"]), lit(0.0)).alias("score"),
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, distances from its language's reference histograms, and pass/fail result."""
    return assess_quality(read_table(spark, folder, "documents"))


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on the pages with article markup."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, fit_weights(pages))


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether and where each document contains an exact or near match of a benchmark item."""
    return find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token ids and whether decoding them reproduces the original text."""
    digest = sha2(text_or_empty(), 256)
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", digest.alias("original")
    )
    return decode_documents(encode_documents(docs)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (digest == col("original")).alias("round_trip"),
    )


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the representative to keep."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
