import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.builders import settings
from tests.llm.texts import EDGE_CASE_TEXTS, create_docs_df, with_conflicting_columns
from tillhouse.llm import char_ngrams
from tillhouse.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tillhouse.llm.queries import language_id, read_table


@pytest.fixture(scope="module")
def corpus(spark, corpus_dir):
    return read_table(spark, corpus_dir, "documents")


@pytest.fixture(scope="module")
def model(corpus):
    return train_language_model(corpus.filter("doc_id % 2 = 0"))


def test_classifies_held_out_documents_without_label_leakage(spark, corpus, tmp_path):
    labels = dict(corpus.select("doc_id", "lang").collect())
    held_out_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    ]
    mislabelled_df = corpus.withColumn(
        "lang", when(col("doc_id").isin(held_out_ids), "wrong").otherwise(col("lang"))
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    result = language_id(spark, str(tmp_path))
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,lang_pred:string,score:double>"
    )
    held_out_rows = result.filter("held_out").collect()
    assert sorted(row.doc_id for row in held_out_rows) == sorted(held_out_ids)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in held_out_rows]) > 0.99
    )


def test_weights_are_sparse_and_scores_calibrated_on_short_unseen_texts(corpus, model):
    assert np.mean(model.weights == 0) > 0.3
    unseen = [
        (row.lang, row.text.split())
        for row in corpus.filter("doc_id % 2 = 1").collect()
    ]
    predictions = [
        (lang, *model.predict(" ".join(words[i : i + 2])))
        for lang, words in unseen
        for i in (20, 30, 40)
    ]
    is_correct, scores = zip(
        *((lang == lang_pred, score) for lang, lang_pred, score in predictions if score)
    )
    assert 0.8 < np.mean(is_correct) < 1
    assert np.mean(scores) == pytest.approx(np.mean(is_correct), abs=0.03)


def test_model_is_independent_of_partitioning(spark, corpus, model):
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        retrained = train_language_model(corpus.filter("doc_id % 2 = 0").repartition(5))
    assert (
        np.array_equal(retrained.weights, model.weights)
        and retrained.temperature == model.temperature
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, corpus, model):
    english, german = (
        corpus.filter(f"lang = '{lang}' AND n_chars > 2000").first().text
        for lang in ("en", "de")
    )
    long_text = english * 20 + (german + "\n") * 300
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "12 + 3 = 15!"),
        (51, long_text),
        (52, german),
        (52, german),
        (None, english),
    ]
    docs = with_conflicting_columns(create_docs_df(spark, rows), "guess", "score")
    result = identify_languages(docs, model).collect()
    predictions = {row.doc_id: (row.lang_pred, row.score) for row in result}
    assert len(result) == len(rows) and all(
        0 <= row.score <= 1 and row.guess == "extra" for row in result
    )
    assert {predictions[doc_id] for doc_id in (0, 1, 2, 3, 50)} == {("und", 0.0)}
    assert [predictions[doc_id][0] for doc_id in (51, 52, None)] == ["de", "de", "en"]
    filtered_df = filter_by_language_score(docs, model)
    cjk_doc_id = next(doc_id for doc_id, text in rows if text and text.startswith("漢"))
    assert filtered_df.columns == docs.columns
    assert {row.doc_id for row in filtered_df.collect()} & {
        0,
        1,
        50,
        cjk_doc_id,
        51,
        52,
        None,
    } == {51, 52, None}
    assert identify_languages(docs.limit(0), model).collect() == []


@pytest.mark.parametrize("lang, expected", [(None, ("und", 0.0)), ("xx", ("xx", 1.0))])
def test_trains_with_zero_or_one_label(spark, lang, expected):
    model = train_language_model(
        create_docs_df(spark, ["some words", None]).withColumn(
            "lang", lit(lang).cast("string")
        )
    )
    assert model.predict("other words") == expected


def test_ngrams_are_counted_exactly_across_blocks(monkeypatch):
    monkeypatch.setattr(char_ngrams, "_BLOCK_CHARS", 4)
    padded = " abab 🙂\x00ab "
    expected = Counter(
        padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
    )
    assert sorted(char_ngrams.count_ngrams("aBab 🙂\x00ab")[1]) == sorted(
        expected.values()
    )
