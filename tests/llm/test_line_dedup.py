import random
import struct
from collections import Counter
from functools import reduce
from itertools import pairwise

import pytest
from pyspark.sql.functions import length
from xxhash import xxh64_intdigest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    get_executed_plan,
    random_words,
    with_conflicting_columns,
)
from tillhouse.llm import line_dedup
from tillhouse.llm.line_dedup import remove_repeated_chunks
from tillhouse.llm.queries import line_dedup as line_dedup_query
from tillhouse.llm.queries import read_table


def random_lines(seed: int, count: int) -> list[str]:
    words = random_words(seed, 4 * count)
    return [" ".join(words[i : i + 4]) for i in range(0, len(words), 4)]


def chained_hash(*values: bytes) -> int:
    """Compute Spark's xxhash64 of the values as an unsigned integer."""
    return reduce(lambda seed, value: xxh64_intdigest(value, seed), values, 42)


def brute_force_dedup(
    texts: dict[int, str | None], line_hash=chained_hash
) -> dict[int, str | None]:
    def rolling_hashes(text: str) -> list[int]:
        hashes = map(line_hash, text.encode().split(b"\n"))
        return [
            (prev << 1 | prev >> 63) % 2**64 ^ curr for prev, curr in pairwise(hashes)
        ]

    counts = Counter(
        value for text in texts.values() for value in rolling_hashes(text or "")
    )
    seen, deduplicated = set(), dict(texts)
    for doc_id, text in sorted(texts.items()):
        if not text or "\n" not in text:
            continue
        lines = text.split("\n")
        repeated_hashes = {
            i: struct.pack("<Q", h)
            for i, h in enumerate(rolling_hashes(text), 1)
            if counts[h] > 1
        }
        chunk_ranges, removed_indices = set(), set()
        for salt in range(4):
            salted = {
                i: chained_hash(value, struct.pack("<i", salt)) ^ 2**63
                for i, value in repeated_hashes.items()
            }
            local_minima = {
                i
                for i in salted
                if salted.get(i - 1, -1) > salted[i] <= salted.get(i + 1, -1)
            }
            boundaries = [
                i for i in range(len(lines) + 1) if i in local_minima or i not in salted
            ]
            chunk_ranges.update(
                (start, stop)
                for start, stop in pairwise(boundaries)
                if stop - start > 1
            )
        for start, stop in sorted(chunk_ranges):
            chunk = tuple(lines[start:stop])
            if chunk in seen and len("".join(chunk)) >= 20:
                removed_indices.update(range(start, stop))
            seen.add(chunk)
        deduplicated[doc_id] = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
    return deduplicated


def collect_deduplicated_texts(docs) -> dict:
    return dict(remove_repeated_chunks(docs).select("doc_id", "text").collect())


def test_sample_corpus_matches_brute_force(spark, corpus_dir):
    texts = dict(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )
    deduplicated = dict(
        line_dedup_query(spark, corpus_dir).select("doc_id", "text").collect()
    )
    assert deduplicated == brute_force_dedup(texts) != texts


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("colliding", [False, True])
def test_deduplicates_by_content_even_if_all_hashes_collide(
    spark, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(
            line_dedup, "_line_hash", lambda line: length(line).cast("long") * 0
        )
    rng = random.Random(1)
    line_pool = [*random_lines(0, 5), "", " ", "\r"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(line_pool, k=rng.randint(1, 30))) for _ in range(60)),
    ]
    texts += texts[-5:]
    expected = brute_force_dedup(
        dict(enumerate(texts)), (lambda _: 0) if colliding else chained_hash
    )
    assert (
        collect_deduplicated_texts(create_docs_df(spark, texts))
        == expected
        != dict(enumerate(texts))
    )


@pytest.mark.parametrize("n_lines", [2, 3, 5, 40])
def test_removes_entire_duplicate_passage_at_any_offset_and_keeps_first_occurrence(
    spark, n_lines
):
    passage = random_lines(1, n_lines)
    paddings = [(random_lines(10 + n, n), random_lines(50 + n, 3)) for n in range(8)]
    deduplicated = collect_deduplicated_texts(
        create_docs_df(
            spark, ["\n".join(prefix + passage + suffix) for prefix, suffix in paddings]
        )
    )
    assert deduplicated[0].split("\n") == passage + paddings[0][1]
    for n in range(1, 8):
        assert deduplicated[n].split("\n") == paddings[n][0] + paddings[n][1]


def test_duplicate_row_does_not_change_chunk_boundaries(spark):
    passages = [random_lines(seed, 2) for seed in range(20)]
    first_text = "\n".join(
        line
        for n, passage in enumerate(passages)
        for line in (*passage, *random_lines(100 + n, 2))
    )
    later_rows = [
        (1 + n, "\n".join([*passage, str(n)])) for n, passage in enumerate(passages)
    ]
    deduplicated = collect_deduplicated_texts(
        create_docs_df(spark, [(0, first_text), (0, first_text), *later_rows])
    )
    assert deduplicated == {0: first_text} | {1 + n: str(n) for n in range(20)}


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    text = "\n".join(random_lines(2, 6))
    long_text = "\n".join(random_lines(3, 30_000))
    rows = [
        (5, text),
        (5, text),
        (None, text),
        (9, text),
        (1, None),
        (20, long_text),
        (21, long_text),
    ]
    docs = with_conflicting_columns(
        create_docs_df(spark, rows), "document", "removed", "chunks"
    )
    result = remove_repeated_chunks(docs)
    assert result.columns == [*docs.columns, "n_chunks_removed", "n_lines_removed"]
    actual = [
        (row.doc_id, row.text, row.n_lines_removed, row["odd.name"])
        for row in result.collect()
    ]
    expected = [
        (5, text, 0),
        (5, text, 0),
        (None, "", 6),
        (9, "", 6),
        (1, None, 0),
        (20, long_text, 0),
        (21, "", 30_000),
    ]
    assert sorted(actual, key=str) == sorted(
        ((*row, "extra") for row in expected), key=str
    )
    assert remove_repeated_chunks(create_docs_df(spark, [])).collect() == []


@pytest.mark.usefixtures("as_if_large")
def test_plan_scans_corpus_once_and_has_no_python_udfs(spark, corpus_dir):
    plan = get_executed_plan(
        remove_repeated_chunks(read_table(spark, corpus_dir, "documents"))
    )
    assert plan.count("FileScan parquet [doc_id") == 1
    assert "Python" not in plan and "Arrow" not in plan
