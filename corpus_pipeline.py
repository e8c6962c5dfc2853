"""Convert raw documents to token ids: language identification, deduplication, decontamination and encoding.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables, and processes the full
output of the previous stage. All stages except the last preserve their input columns. Empty input produces empty
output; null texts are dropped in the first stage, and duplicate rows in the third.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, size, struct

from tillhouse.llm.decontamination import drop_contaminated, with_long_lines
from tillhouse.llm.language_id import filter_by_language_score, train_language_model
from tillhouse.llm.line_dedup import remove_repeated_chunks
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.piece_codec import encode_documents
from tillhouse.llm.queries import read_table
from tillhouse.sources.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the `lang` labels, then drop documents with no letters or a low language score."""
    return filter_by_language_score(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate chunks of lines, recompute `n_chars`, and drop documents left blank by the removal."""
    metadata = struct("*").withField("text", lit("")).alias("others")
    deduplicated_df = remove_repeated_chunks(docs.select("doc_id", "text", metadata))
    filtered_df = deduplicated_df.filter(
        (col("n_chunks_removed") == 0) | col("text").rlike(r"\S")
    )
    row = (
        col("others")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("long"))
    )
    return filtered_df.select(row.alias("row")).select("row.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item or one of its long lines, since line dedup can split an item."""
    return drop_contaminated(
        docs, with_long_lines(read_table(spark, sf_dir, "benchmark"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece `ids` and token count, `n_tokens`."""
    return encode_documents(docs).withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, writing intermediate Parquet to the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for name, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
