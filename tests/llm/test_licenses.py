import pytest

from tests.compare import assert_matches_sql, collect_sorted
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_docs_df,
    random_words,
    with_conflicting_columns,
)
from tillhouse.llm.license_templates import NOTICES, Template
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.queries import license_scan
from tillhouse.llm.sql import LICENSE_FAMILY_PLACES

BSD_NOTICE_WORDS = next(
    notice for notice in NOTICES if notice.label == "bsd"
).text.split()


def spans(spark, texts, **options) -> list[list[tuple]]:
    rows = sorted(scan_licenses(create_docs_df(spark, texts), **options).collect())
    return [
        [
            (span.label, span.first_word, span.last_word, span.similarity)
            for span in row.spans
        ]
        for row in rows
    ]


def test_sample_corpus_matches_sql(spark, corpus_dir):
    assert_matches_sql(
        license_scan(spark, corpus_dir).drop("labels", "score"),
        LICENSE_FAMILY_PLACES,
        corpus_dir,
    )


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_rows_and_conflicting_columns_match_sql(spark, tmp_path):
    license_variants = [
        "CC-BY cc cc by by",
        "MIT\nLicense_apache license",
        "mit licensee",
        "MİT license",
        "gnu general public",
    ]
    long_text = " ".join(
        [*random_words(1, 50_000), "GNU General Public License", *["cc by"] * 2_000]
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *license_variants, long_text]),
        (99, "cc by"),
        (99, "cc by"),
        (None, "mit license"),
    ]
    docs = with_conflicting_columns(
        create_docs_df(spark, rows), "words", "position", "template", "spans"
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = license_scan(spark, str(tmp_path))
    assert_matches_sql(
        result.drop("labels", "score"), LICENSE_FAMILY_PLACES, str(tmp_path)
    )
    assert collect_sorted(result.filter("doc_id IN (0, 99)"), "labels", "score") == [
        ("", 0.0),
        ("cc-by", 1.0),
        ("cc-by", 1.0),
    ]
    assert scan_licenses(create_docs_df(spark, [])).collect() == []


def test_adjacent_diagonals_merge_into_one_span(spark):
    prefix = random_words(1, 10)
    n = len(BSD_NOTICE_WORDS)
    edited = [
        *BSD_NOTICE_WORDS[:7],
        "any",
        "kind",
        *BSD_NOTICE_WORDS[7:14],
        *BSD_NOTICE_WORDS[15:],
    ]
    exact_spans, edited_spans, repeated_spans = spans(
        spark,
        [
            " ".join(prefix + words)
            for words in (BSD_NOTICE_WORDS, edited, BSD_NOTICE_WORDS + BSD_NOTICE_WORDS)
        ],
    )
    assert exact_spans == [("bsd", 10, 9 + n, 1.0)]
    assert edited_spans == [("bsd", 10, 10 + n, (n - 1) / (n + 1))]
    assert repeated_spans == [("bsd", 10, 9 + n, 1.0), ("bsd", 10 + n, 9 + 2 * n, 1.0)]
    assert spans(spark, [" ".join(edited)], max_drift=0) == [[]]


def test_partial_scattered_or_reordered_matches_fail_verification(spark):
    words = random_words(2, 9)
    scattered = [
        *words[:3],
        *random_words(3, 20),
        *words[3:6],
        *random_words(4, 20),
        *words[6:],
    ]
    texts = [
        " ".join(variant)
        for variant in (words[:4], scattered, words[6:] + words[3:6] + words[:3])
    ]
    assert spans(spark, texts, templates=[Template("own", " ".join(words), 0.6)]) == [
        [],
        [],
        [],
    ]
