import html
import random
import re
from collections import Counter

import pytest

from tests.builders import create_df
from tests.compare import sort_rows, collect_sorted
from tests.llm.texts import random_words, with_conflicting_columns
from tillhouse.llm.html_extraction import (
    find_max_score_span,
    extract_main_text,
    fit_weights,
    main_text,
)
from tillhouse.llm.queries import html_extraction, read_table

PAGE_SCHEMA = "page_id bigint, url string, html string"


@pytest.fixture(scope="module")
def weights(spark, corpus_dir):
    return fit_weights(read_table(spark, corpus_dir, "pages"))


def make_non_semantic_page(seed: int, wrapper_tag: str) -> tuple[str, str]:
    """Return the HTML and main text of a page whose boilerplate has no semantic tags, ids or class names."""
    rng = random.Random(seed)

    def make_text(min_words: int, max_words: int) -> str:
        return " ".join(random_words(rng.random(), rng.randint(min_words, max_words)))

    def make_links() -> str:
        return (
            "<div><ul>"
            + "".join(f"<li><a href=/>{make_text(1, 3)}</a></li>" for _ in range(6))
            + "</ul></div>"
        )

    title = make_text(3, 8)
    paragraphs = [make_text(2, 60) for _ in range(rng.randint(3, 8))]
    body = (
        f"<{wrapper_tag}><h1>{title}</h1>"
        + "".join(f"<p>{text}</p>" for text in paragraphs)
        + f"</{wrapper_tag}>"
    )
    page = f"<html><body>{make_links()}<div>{make_text(2, 4)}</div>{body}{make_links()}<div>{make_text(5, 15)}</div></body></html>"
    return page, "\n\n".join([title, *paragraphs])


def test_extracts_article_text_from_sample_pages(spark, corpus_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = read_table(spark, corpus_dir, "pages").collect()
    expected = [
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        )
        for page in pages
    ]
    assert collect_sorted(html_extraction(spark, corpus_dir)) == sort_rows(expected)


def test_weights_fitted_on_labelled_pages_generalize_to_unlabelled_pages(spark):
    model = fit_weights(
        create_df(
            spark,
            PAGE_SCHEMA,
            [
                (seed, "", make_non_semantic_page(seed, "article")[0])
                for seed in range(50)
            ],
        )
    )
    assert all(
        (weight > 0) == feature.startswith("word") for feature, weight in model.items()
    )
    assert model["<li>"] < model["<p>"] and model["word in a link"] < model["word"]
    held_out = [make_non_semantic_page(seed, "div") for seed in range(100, 200)]
    assert sum(main_text(page, model) == text for page, text in held_out) >= 95


def test_word_recall_and_precision_on_held_out_pages_without_semantic_markup(
    spark, corpus_dir
):
    pages = read_table(spark, corpus_dir, "pages")
    model = fit_weights(pages.filter("page_id % 2 = 0"))
    n_correct = 0
    n_expected = 0
    n_extracted = 0
    for page in pages.filter("page_id % 2 = 1").collect():
        non_semantic_html = re.sub(
            r"<(/?)(?:article|aside|div|footer|header|main|nav)\b[^>]*",
            r"<\1div",
            page.html,
        )
        expected, extracted = (
            Counter(main_text(markup, model).split())
            for markup in (page.html, non_semantic_html)
        )
        n_correct += (expected & extracted).total()
        n_expected += expected.total()
        n_extracted += extracted.total()
    assert n_correct >= 0.99 * n_expected and n_correct >= 0.9 * n_extracted


@pytest.mark.parametrize(
    "page, text",
    [
        ("plain &amp; simple &#233;&#x1F642; &lt;b&gt;", "plain & simple é🙂 <b>"),
        (
            "<p>  one\n\t<i>tw</i>o&nbsp;<br>three<br> <br>four<p>five",
            "one two three\n\nfour\n\nfive",
        ),
        (
            "<title>no</title><script>x='</p>no'</script><style>no</style><!-- no --><p hidden>no<p>yes",
            "yes",
        ),
        (
            "<header>no</header><article><header><h1>A</h1></header><p>b<footer>no</footer></article>",
            "A\n\nb",
        ),
        (
            "<article><p>a<div class='inline-ad'><p>no no no</div><p>b<form><input>no</form></article>",
            "a\n\nb",
        ),
        (
            "<article><p>a<article>no no no</article></article><div id=comments><p>no no no no</div>",
            "a",
        ),
        (
            "<div>"
            + "no " * 200
            + "</div><article><ul><li>a<li><a href=/>b</a></ul></article>",
            "a\n\nb",
        ),
        (
            "<body class=nav-open><form><main class=has-sidebar><p>a<aside>no no</aside></main></form>",
            "a",
        ),
        ("<p class=cookie-notice>no no<p>a</b></div><![x]> < b", "a < b"),
        ("<nav><a href=/>no</a></nav>", ""),
        (
            "<svg/><P TITLE='no > no'>a &#" + "9" * 5_000 + "; <!-- no",
            "a \N{REPLACEMENT CHARACTER}",
        ),
        ("a" + "<a " * 100_000, "a"),
    ],
    ids=lambda value: value[:20],
)
def test_handles_markup_edge_cases(weights, page, text):
    assert main_text(page, weights) == text


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    paragraphs = random_words(1, 30_000)
    long_html = (
        "<div>" * 5_000
        + "<article>"
        + "".join(f"<p><b>{paragraph}" for paragraph in paragraphs)
    )
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>a"),
        (3, "u", "<p>b"),
        (3, "u", "<p>b"),
        (4, "u", long_html),
    ]
    pages = with_conflicting_columns(
        create_df(spark, PAGE_SCHEMA, rows), "text", "n_chars", "feature"
    )
    texts = ["", "", "a", "b", "b", "\n\n".join(paragraphs)]
    expected = [
        (page_id, url, text, len(text)) for (page_id, url, _), text in zip(rows, texts)
    ]
    assert collect_sorted(extract_main_text(pages, fit_weights(pages))) == sort_rows(
        expected
    )
    assert (
        extract_main_text(pages.limit(0), fit_weights(pages.limit(0))).collect() == []
    )


def test_max_score_span_matches_brute_force_and_returns_first_on_ties():
    rng = random.Random(0)
    for _ in range(300):
        scores = [rng.randint(-5, 4) for _ in range(rng.randint(0, 12))]
        sums = [
            sum(scores[start:stop])
            for stop in range(len(scores) + 1)
            for start in range(stop + 1)
        ]
        assert sum(scores[find_max_score_span(scores)]) == max(sums)
    assert find_max_score_span([2, -5, 2]) == slice(0, 1)
