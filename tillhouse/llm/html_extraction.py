"""Extract the main text of web pages as a maximum-scoring subsequence (Pasternack and Roth, 2009).

Words get positive scores and tags get negative scores, and one linear scan finds the contiguous span with the
highest sum. Weights are log-likelihood ratios of content versus boilerplate. They are learned from labelled pages
(those that wrap their content in an article element) and are also applied to unlabelled pages.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, length, xxhash64

from tillhouse.llm.expressions import text_or_empty
from tillhouse.llm.html_tokens import (
    INLINE_TAGS,
    Token,
    find_main_article,
    tokenize_page,
)
from tillhouse.llm.tasks import map_rows, make_scalar_udf

WORD = "word"
LINK_WORD = "word in a link"
FURNITURE_WORD = "word in furniture"
STRAY_WORD = "word beside the article"
ARTICLE_TAG = "tag in the article"

# Prior feature weights, before fitting on labelled pages. Unlisted tags default to `_PRIOR_TAG_WEIGHT`.
_LEAST_WORD_WEIGHT, _LEAST_TAG_COST = 1e-3, 1e-6
_PRIOR_WORD_WEIGHTS = {
    WORD: 1.0,
    LINK_WORD: 0.1,
    FURNITURE_WORD: _LEAST_WORD_WEIGHT,
    STRAY_WORD: _LEAST_WORD_WEIGHT,
}
_PROSE_TAGS = INLINE_TAGS | frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
_PRIOR_WEIGHTS = {
    **_PRIOR_WORD_WEIGHTS,
    **{f"<{slash}{tag}>": -0.1 for tag in _PROSE_TAGS for slash in ("", "/")},
    ARTICLE_TAG: -_LEAST_TAG_COST,
}
_PRIOR_TAG_WEIGHT = -3.0
_PRIOR_OBSERVATIONS = 20
# Assumed fraction of incorrect labels. Keeps the ratio finite for features seen in only one class.
_LABEL_NOISE = 0.005
# Inline tags do not end a block. Cap their penalty so training articles without links cannot cause sentence splits.
_MAX_INLINE_COST = 0.25
# HTML has fewer than 150 elements. Custom tags beyond this feature limit keep the prior weight.
_MAX_FEATURES = 1_000


def fit_weights(pages: DataFrame, sample_size: int = 5_000) -> dict[str, float]:
    """Fit feature weights on the labelled pages in a hash-based sample of about `sample_size` rows."""
    n_buckets = max(1, math.ceil(pages.count() / sample_size))
    sample = (
        pages.filter(xxhash64("page_id", "url") % n_buckets == 0)
        .select(text_or_empty("html"))
        .distinct()
    )
    counts = map_rows(
        sample, _count_labelled_features, "feature string, content bigint, total bigint"
    )
    totals = counts.groupBy("feature").agg(
        F.sum("content").alias("content"), F.sum("total").alias("total")
    )
    top_features = totals.orderBy(desc("total"), "feature").take(_MAX_FEATURES)

    total_content = 1 + sum(row.content for row in top_features)
    total_boilerplate = 1 + sum(row.total - row.content for row in top_features)
    weights = dict(_PRIOR_WEIGHTS)
    for feature, content, total in top_features:
        p_content = content / total_content
        p_boilerplate = (total - content) / total_boilerplate
        log_ratio = math.log(
            (p_content + _LABEL_NOISE * p_boilerplate)
            / (p_boilerplate + _LABEL_NOISE * p_content)
        )
        confidence = total / (total + _PRIOR_OBSERVATIONS)
        weight = confidence * log_ratio + (1 - confidence) * weights.get(
            feature, _PRIOR_TAG_WEIGHT
        )
        weights[feature] = _clamp_weight(feature, weight)
    return weights


def extract_main_text(pages: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Extract the main text from each page's full `html`, returning `page_id`, `url`, `text` and `n_chars`.

    Whitespace within a block is collapsed, and blocks are separated by a blank line. Boilerplate inside the best
    span, such as an ad between paragraphs, is removed. Pages that are null, empty or have no words produce an empty
    string. Ties go to the first span. Duplicate rows produce duplicate results, and other columns are ignored.
    No shuffle is required.
    """
    text = make_scalar_udf(partial(main_text, weights=dict(weights)), "string")(
        text_or_empty("html")
    )
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", length("text").cast("long")
    )


def main_text(html: str, weights: Mapping[str, float]) -> str:
    tokens = tokenize_page(html)
    article = find_main_article(tokens)
    features = (
        _semantic_feature(token, article) or _base_feature(token) for token in tokens
    )
    scores = [
        weights.get(feature, _PRIOR_TAG_WEIGHT) * _feature_count(token)
        for token, feature in zip(tokens, features)
    ]
    return _render_text(tokens[find_max_score_span(scores)])


def find_max_score_span(scores: Sequence[float]) -> slice:
    """Return the first maximum-sum span (Kadane's algorithm), or an empty slice if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = slice(start, i + 1)
            best_sum = running_sum
    return best_span


def _clamp_weight(feature: str, weight: float) -> float:
    if feature in _PRIOR_WORD_WEIGHTS:
        return max(weight, _LEAST_WORD_WEIGHT)
    max_cost = _MAX_INLINE_COST if feature.strip("</>") in INLINE_TAGS else math.inf
    return min(max(weight, -max_cost), -_LEAST_TAG_COST)


def _base_feature(token: Token) -> str:
    """Return the token's base feature, which does not depend on semantic markup."""
    return f"<{token.tag}>" if token.tag else LINK_WORD if token.in_link else WORD


def _semantic_feature(token: Token, article: int | None) -> str | None:
    """Return the token's feature derived from semantic markup, if any."""
    in_article = article is not None and token.article == article
    if token.tag:
        return ARTICLE_TAG if in_article else None
    return (
        FURNITURE_WORD
        if token.in_furniture
        else None if article is None or in_article else STRAY_WORD
    )


def _feature_count(token: Token) -> int:
    """Return the token's weight multiplier. Boilerplate is penalized for its two outer tags, not for nested tags."""
    return token.n_words if token.tag is None else int(not token.in_furniture)


def _count_labelled_features(html: str) -> Iterator[tuple]:
    """Yield (feature, content count, total count) for a labelled page.

    Tokens count towards both their base and semantic features, so base weights are learned independently of markup.
    """
    tokens = tokenize_page(html)
    if (article := find_main_article(tokens)) is None:
        return
    content_counts = Counter()
    total_counts = Counter()
    for token in tokens:
        count = 1 if token.tag else token.n_words
        is_content = token.article == article and bool(
            token.tag or not token.in_furniture
        )
        for feature in filter(
            None, (_base_feature(token), _semantic_feature(token, article))
        ):
            total_counts[feature] += count
            content_counts[feature] += count * is_content
    yield from (
        (feature, content_counts[feature], count)
        for feature, count in total_counts.items()
        if count
    )


def _render_text(tokens: Sequence[Token]) -> str:
    """Render non-boilerplate tokens as text. One `<br>` is a space; two in a row or a non-inline tag end the block."""
    blocks, after_break = [[]], False
    for token in tokens:
        if token.in_furniture:
            continue
        if token.tag is None:
            blocks[-1].append(token.text)
            after_break = after_break and not token.n_words
        elif token.tag == "br" and not after_break:
            blocks[-1].append(" ")
            after_break = True
        elif token.tag == "br" or token.tag.lstrip("/") not in INLINE_TAGS:
            blocks.append([])
    return "\n\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )
