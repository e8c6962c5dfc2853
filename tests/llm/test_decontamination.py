import random

import numpy as np
import pytest

from tests.builders import create_df
from tests.compare import sort_rows, collect_sorted
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    random_words,
    with_conflicting_columns,
)
from tillhouse.llm.benchmark_index import BenchmarkIndex, MatchConfig, tokenize_words
from tillhouse.llm.cgk import CgkHasher, find_closest_span
from tillhouse.llm.decontamination import drop_contaminated, find_leaks, with_long_lines
from tillhouse.llm.queries import benchmark_decontamination, read_table

BENCHMARK_SCHEMA = "item_id bigint, text string"


def substring_edit_distance(pattern: list, text: list) -> int:
    """Return the minimum edit distance from `pattern` to any substring of `text`, using full dynamic programming."""
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def apply_random_edits(
    words: list[str], n_edits: int, vocab: list[str], rng: random.Random
) -> list[str]:
    edited = list(words)
    for _ in range(n_edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(edited)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        edited[pos : pos + n_deleted] = rng.choices(vocab, k=n_inserted)
    return edited


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, corpus_dir
):
    items = [
        " ".join(tokenize_words(row.text))
        for row in read_table(spark, corpus_dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: " ".join(tokenize_words(row.text))
        for row in read_table(spark, corpus_dir, "documents").collect()
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert collect_sorted(
        benchmark_decontamination(spark, corpus_dir), "doc_id", "contaminated"
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    "edit_rate, least_recall", [(0, 1), (0.1, 1), (0.2, 0.99), (0.3, 0.95)]
)
def test_recall_against_brute_force_with_no_false_positives(edit_rate, least_recall):
    rng = random.Random(1)
    vocab = random_words(0, 400)
    items = [rng.choices(vocab, k=length) for length in [*range(5, 70), 100, 200] * 3]
    index = BenchmarkIndex(list(enumerate(items)), MatchConfig())
    assert all(table.recall >= 0.99 for table in index.tables)
    edited_items = [
        apply_random_edits(item, int(edit_rate * len(item)), vocab, rng)
        for item in items
    ]
    paddings = [rng.choices(vocab, k=rng.choice([0, 15])) for _ in edited_items]
    texts = [
        prefix + edited + suffix
        for prefix, edited, suffix in zip(paddings, edited_items, reversed(paddings))
    ]
    detected = []
    for item_id, (text, leaks) in enumerate(
        zip(texts, index.search([" ".join(text) for text in texts]))
    ):
        for leak in leaks:
            assert (
                leak.edits
                == substring_edit_distance(items[leak.item_id], text)
                <= len(items[leak.item_id]) / 5
            )
        if substring_edit_distance(items[item_id], text) <= len(items[item_id]) / 5:
            detected.append(item_id in [leak.item_id for leak in leaks])
    assert np.mean(detected) >= least_recall


def test_find_closest_span_matches_reference_edit_distance():
    rng = random.Random(2)
    for _ in range(500):
        pattern = rng.choices(range(3), k=rng.randint(1, 9))
        text = rng.choices(range(4), k=rng.randint(0, 20))
        edits, start, stop = find_closest_span(pattern, text)
        assert (
            edits
            == substring_edit_distance(pattern, text)
            == substring_edit_distance(pattern, text[start:stop])
        )


def test_cgk_embedding_has_low_hamming_distance_for_shifted_input():
    rng = np.random.default_rng(0)
    symbols = rng.integers(1, 1 << 32, 100, dtype=np.uint32)
    embeddings = CgkHasher.draw(40, 200, rng).embed(
        np.stack([symbols[:40], symbols[1:41], symbols[50:90]])
    )
    shifted_distance, unrelated_distance = (
        (embeddings[..., 0] != embeddings[..., i]).mean() for i in (1, 2)
    )
    assert shifted_distance < 0.4 < 0.9 < unrelated_distance


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("block_words", [25, 10_000])
def test_handles_edge_case_rows_and_conflicting_columns_across_block_sizes(
    spark, block_words
):
    first = " ".join(random_words(1, 20))
    second = " ".join(random_words(2, 20))
    items = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [(1, first), (1, first), (None, second), (3, None), (4, ""), (5, "x")],
    )
    long_text = " ".join([*random_words(3, 100_000), first, first])
    contaminated = [
        (50, long_text),
        *[(51, f"{second} {first}")] * 2,
        (None, first.upper().replace(" ", "!\n")),
    ]
    docs = with_conflicting_columns(
        create_docs_df(spark, [*enumerate(EDGE_CASE_TEXTS), *contaminated]),
        "leaks",
        "digest",
    )
    result = find_leaks(docs, items, block_words=block_words).collect()
    both_leaks = [(None, 0, 19, 0), (1, 20, 39, 0)]
    assert len(result) == len(EDGE_CASE_TEXTS) + 4
    assert sort_rows(
        (row.doc_id, list(map(tuple, row.leaks))) for row in result if row.contaminated
    ) == [
        (None, [(1, 0, 19, 0)]),
        (50, [(1, 100_000, 100_019, 0)]),
        (51, both_leaks),
        (51, both_leaks),
    ]
    clean_df = drop_contaminated(docs, items, block_words=block_words)
    assert clean_df.columns == docs.columns and collect_sorted(
        clean_df, "doc_id", "text"
    ) == list(enumerate(EDGE_CASE_TEXTS))


def test_with_long_lines_matches_long_lines_as_separate_items(spark):
    long = " ".join(random_words(1, 13))
    short = " ".join(random_words(2, 12))
    items = create_df(spark, BENCHMARK_SCHEMA, [(1, f"{long}\n{short}")])
    docs = create_docs_df(spark, [long, short])
    assert collect_sorted(drop_contaminated(docs, items), "doc_id") == [(0,), (1,)]
    assert collect_sorted(
        drop_contaminated(docs, with_long_lines(items)), "doc_id"
    ) == [(1,)]


def test_empty_tables(spark):
    assert collect_sorted(
        find_leaks(
            create_docs_df(spark, ["some words"]),
            create_df(spark, BENCHMARK_SCHEMA, []),
        )
    ) == [(0, False, [])]
    assert (
        find_leaks(
            create_docs_df(spark, []),
            create_df(spark, BENCHMARK_SCHEMA, [(1, "a b c d e")]),
        ).collect()
        == []
    )
