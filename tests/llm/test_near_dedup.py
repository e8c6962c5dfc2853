import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, collect_sorted
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    random_words,
    with_conflicting_columns,
)
from tillhouse.llm.minhash import MinHash
from tillhouse.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tillhouse.llm.near_tiles import open_tiles
from tillhouse.llm.queries import near_dedup, read_table
from tillhouse.llm.sql import NEAR_DUPLICATE_GROUPS


def assert_groups_match_sql(spark, directory, rows, **options):
    with_conflicting_columns(
        create_docs_df(spark, rows), "node", "digest", "kept"
    ).write.parquet(f"{directory}/documents.parquet")
    groups = near_duplicate_groups(
        read_table(spark, str(directory), "documents"), **options
    )
    assert_matches_sql(groups, NEAR_DUPLICATE_GROUPS, str(directory))


def test_sample_corpus_matches_sql(spark, corpus_dir):
    assert_matches_sql(near_dedup(spark, corpus_dir), NEAR_DUPLICATE_GROUPS, corpus_dir)


def test_skewed_buckets_transitive_chains_and_threshold_cases_match_sql(
    spark, tmp_path
):
    rng = random.Random(0)
    base = random_words(1, 100)
    chain = random_words(2, 400)
    # Most variants are too dissimilar to match their bucket's pivot, so they connect only through each other.
    variants = [
        [word if rng.random() > 0.04 else "other" for word in base] for _ in range(40)
    ]
    near_duplicates = [[*variant, "more", "words"] for variant in variants]
    sliding_windows = [chain[start : start + 80] for start in range(0, 300, 10)]
    at_threshold = [
        random_words(3, 104),
        random_words(3, 79),
        random_words(4, 104),
        random_words(4, 78),
    ]
    texts = [
        " ".join(words)
        for words in variants
        + near_duplicates
        + sliding_windows
        + at_threshold
        + [random_words(5, 30)] * 60
    ]
    rng.shuffle(texts)
    assert_groups_match_sql(spark, tmp_path, texts, tile_weight=3)


def test_pages_that_share_only_boilerplate_are_never_paired(
    spark, tmp_path, monkeypatch
):
    max_bucket_sizes = []

    def open_tiles_spy(members, tile_weight):
        max_bucket_sizes.append(
            members.groupBy("bucket").count().agg(F.max("count")).first()[0]
        )
        return open_tiles(members, tile_weight)

    monkeypatch.setattr("tillhouse.llm.near_dedup.open_tiles", open_tiles_spy)
    pages = [random_words(0, 100) + random_words(seed, 25) for seed in range(1, 200)]
    near_duplicates = [[*page[:-3], "changed"] for page in pages[:5]]
    assert_groups_match_sql(
        spark,
        tmp_path,
        [" ".join(words) for words in pages + near_duplicates],
        tile_weight=16,
    )
    assert max_bucket_sizes[0] <= 20


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_and_conflicting_columns_match_sql(spark, tmp_path):
    long_doc = random_words(1, 30_000)
    shared_prefix_doc = long_doc[:10_000] + random_words(2, 20_000)
    long_texts = map(" ".join, (long_doc, long_doc[9:], shared_prefix_doc))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB ",
        "É b",
        "é b",
        *long_texts,
    ]
    rows = [
        *enumerate(texts),
        (90, "twice"),
        (90, "twice"),
        (90, "a b"),
        (None, "a  b"),
        (None, "alone"),
    ]
    assert_groups_match_sql(spark, tmp_path, rows)


def test_keeps_one_row_per_duplicate_group(spark):
    text = " ".join(random_words(1, 50))
    rows = [
        (3, text),
        (3, text),
        (4, text),
        (5, text + " more"),
        (None, text),
        (6, "other"),
        (7, None),
        (8, None),
    ]
    docs = with_conflicting_columns(create_docs_df(spark, rows), "kept")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated, "doc_id", "text") == [
        (3, text),
        (6, "other"),
        (7, None),
        (8, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_docs_df(spark, [])).collect() == []


def test_bayesian_filter_prunes_dissimilar_pairs_and_keeps_pairs_at_threshold():
    minhash = MinHash()

    def compute_pass_rate(n_shared_words: int) -> float:
        texts = [
            " ".join(random_words(seed, length)).encode()
            for seed in range(300)
            for length in (204, n_shared_words)
        ]
        signatures = np.stack(
            [np.frombuffer(minhash.sketch(text)[1], np.uint32) for text in texts]
        )
        return len(minhash.survivors(signatures, np.arange(600).reshape(-1, 2))) / 300

    assert (compute_pass_rate(154), compute_pass_rate(74)) == (1, 0)
