import pytest
from tokenizers import Tokenizer

from tests.compare import sort_rows, collect_sorted
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    random_words,
    with_conflicting_columns,
)
from tillhouse.llm.frequent import top_k_by_frequency
from tillhouse.llm.queries import read_table, token_counts
from tillhouse.llm.token_counts import count_tokens

LONG_TEXTS = [" ".join(random_words(1, 30_000)), "".join(random_words(2, 2_000))]
SKEWED_TEXTS = [f"the the cat's\n{word}" for word in random_words(3, 100)]
ROWS = [
    *enumerate(EDGE_CASE_TEXTS + LONG_TEXTS + SKEWED_TEXTS),
    (7, "twice"),
    (7, "twice"),
    (None, "no id"),
]


def test_sample_corpus_matches_sentencepiece(spark, corpus_dir, pieces):
    texts = (
        read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )
    expected_counts = [
        (doc_id, len(text.encode()), len(pieces.encode(text))) for doc_id, text in texts
    ]
    result = token_counts(spark, corpus_dir)
    assert (
        result.schema.simpleString()
        == "struct<doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean>"
    )
    assert collect_sorted(result) == sort_rows(
        (*row, row[2] > 4096) for row in expected_counts
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("max_frequent", [0, 1_000])
def test_edge_case_rows_and_conflicting_columns_with_either_join_strategy(
    spark, pieces, max_frequent
):
    docs = with_conflicting_columns(
        create_docs_df(spark, ROWS), "pre_token", "n_tokens", "rare"
    )
    expected = [
        (doc_id, len((text or "").encode()), len(pieces.encode(text or "")))
        for doc_id, text in ROWS
    ]
    assert collect_sorted(count_tokens(docs, max_frequent=max_frequent)) == sort_rows(
        expected
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_tokens(spark, texts):
    assert collect_sorted(count_tokens(create_docs_df(spark, texts))) == [
        (doc_id, 0, 0) for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_json_tokenizer_counts_match_hugging_face(spark, tokenizer_dir, name):
    encode = Tokenizer.from_file(f"{tokenizer_dir}/{name}").encode
    expected = [
        (doc_id, len(encode(text or "", add_special_tokens=False)))
        for doc_id, text in ROWS
    ]
    counts = count_tokens(create_docs_df(spark, ROWS), f"{tokenizer_dir}/{name}")
    assert collect_sorted(counts, "doc_id", "n_tokens") == sort_rows(expected)


@pytest.mark.parametrize("limit", [1, 40, 1_000])
def test_histogram_threshold_selects_exact_top_k(spark, limit):
    counts = spark.range(1, 300).selectExpr("id", "1000 div id AS frequency")
    assert (
        collect_sorted(top_k_by_frequency(counts, "id", limit))
        == collect_sorted(counts)[:limit]
    )
