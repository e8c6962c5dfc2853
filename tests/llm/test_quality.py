import math

import pytest
from pyspark.sql.functions import avg, col, when

from tests.builders import create_df
from tests.compare import assert_matches_sql, collect_sorted
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    random_words,
    with_conflicting_columns,
)
from tillhouse.llm.quality import assess_quality, jensen_shannon_distance
from tillhouse.llm.queries import quality_rules, read_table
from tillhouse.llm.sql import TEXT_STATISTICS

RESULT_COLUMNS = ("kept", "char_distance", "word_distance", "reason")


def test_statistics_match_sql_and_filter_matches_held_out_labels(spark, corpus_dir):
    result = quality_rules(spark, corpus_dir)
    assert_matches_sql(result.drop(*RESULT_COLUMNS), TEXT_STATISTICS, corpus_dir)
    assert result.filter("base_failed AND kept").isEmpty()
    labeled = result.filter("NOT base_failed").join(
        read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labeled.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.1


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_and_conflicting_columns_match_sql(spark, tmp_path):
    ngram = random_words(1, 8)
    filler = random_words(2, 40)
    repetition_cases = [
        ngram,
        ngram * 2,
        ["a"] * 8,
        ["a"] * 9,
        ngram + filler + ngram[:7],
        ngram + filler + ngram + filler[:3],
    ]
    long_text = " ".join(random_words(3, 40_000) + random_words(3, 5_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *map(" ".join, repetition_cases),
        "a\n\na\n \n \na \na",
        long_text,
    ]
    docs = create_docs_df(
        spark, [*enumerate(texts), (99, "same"), (99, "same"), (None, "no id")]
    )
    docs = with_conflicting_columns(
        docs.withColumn("lang", when(col("doc_id") % 2 == 0, "en")),
        "words",
        "reference",
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = quality_rules(spark, str(tmp_path))
    assert_matches_sql(result.drop(*RESULT_COLUMNS), TEXT_STATISTICS, str(tmp_path))
    results_without_reference = set(
        collect_sorted(result.filter("NOT base_failed"), *RESULT_COLUMNS)
    )
    assert results_without_reference == {(True, None, None, None)}
    assert assess_quality(docs.limit(0)).collect() == []


def test_duplicated_spam_does_not_skew_reference_distribution(spark, corpus_dir):
    docs = (
        read_table(spark, corpus_dir, "documents")
        .filter("lang = 'es'")
        .select("doc_id", "text", "lang")
    )
    spam_text = " ".join(f"{word}###" for word in random_words(4, 60))
    spam_docs = create_df(
        spark, docs.schema, [(-n, spam_text, "es") for n in range(1, 60)]
    )
    result = assess_quality(docs.union(spam_docs))
    assert set(collect_sorted(result.filter("doc_id < 0"), "reason")) == {
        ("character_mix",)
    }
    high_quality_labels = read_table(spark, corpus_dir, "labels").filter("quality = 1")
    assert (
        result.join(high_quality_labels, "doc_id")
        .filter("NOT kept AND NOT base_failed")
        .isEmpty()
    )


def test_jensen_shannon_distance(spark):
    pairs = [([1, 3], [2, 6]), ([5, 0], [0, 2]), ([1, 1], [4, 0]), ([0, 0], [1, 1])]
    distance = jensen_shannon_distance(col("p"), col("q"))
    actual = [
        row[0]
        for row in create_df(spark, "p array<int>, q array<int>", pairs)
        .select(distance)
        .collect()
    ]
    assert actual == pytest.approx([0, 1, math.sqrt(1.5 - 0.75 * math.log2(3)), None])
