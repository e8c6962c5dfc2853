"""DuckDB reference implementations of the corpus query results that can be expressed in SQL."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NOT_SPACE = r"[^\x20\x09-\x0D]+"
_ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _build_ngram_ctes(text_expr: str, pattern: str, ngram_size: int) -> str:
    """Build two CTEs: `docs` with each document's words, and `runs` with the n-gram starting at each word position."""
    lead_exprs = ", ".join(
        f"lead(word, {offset}) OVER in_order" for offset in range(ngram_size)
    )
    return f"""
    docs AS MATERIALIZED (
        SELECT row_number() OVER () AS row, doc_id, {text_expr} AS whole, regexp_extract_all(whole, '{pattern}') AS words,
               len(words) AS n_words
        FROM (SELECT doc_id, text FROM documents)),
    runs AS (
        SELECT row, start, n_words, concat_ws(' ', {lead_exprs}) AS run
        FROM (SELECT row, n_words, unnest(words) AS word, unnest(range(n_words)) AS start FROM docs)
        WINDOW in_order AS (PARTITION BY row ORDER BY start))"""


# The `license_scan` columns that describe mentions of the four license families.
LICENSE_FAMILY_PLACES = f"""WITH {_build_ngram_ctes(_LOWERCASE_TEXT, _ALPHANUMERIC, 4)},
    places AS (
        SELECT row, start, CASE WHEN run = 'gnu general public license' THEN 'gpl'
                                WHEN run || ' ' LIKE 'apache license %' THEN 'apache'
                                WHEN run || ' ' LIKE 'cc by %' THEN 'cc-by'
                                WHEN run || ' ' LIKE 'mit license %' THEN 'mit' END AS label
        FROM runs WHERE label IS NOT NULL)
    SELECT doc_id, n_words, count(label) AS n_base, min(start) AS first_word, max(start) AS last_word,
           coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
    FROM docs LEFT JOIN places USING (row) GROUP BY row, doc_id, n_words"""

# The `quality_rules` columns that do not depend on a language's reference histograms.
TEXT_STATISTICS = rf"""WITH {_build_ngram_ctes("coalesce(text, '')", _NOT_SPACE, 8)},
    repeated AS (FROM runs WHERE start + 8 <= n_words QUALIFY count(*) OVER (PARTITION BY row, run) > 1),
    covered AS (SELECT row, count(DISTINCT start + step) AS n FROM repeated, range(8) AS steps(step) GROUP BY row),
    lines AS (
        SELECT row, count(*) - count(DISTINCT line) AS n
        FROM (SELECT row, unnest(string_split(whole, chr(10))) AS line FROM docs)
        WHERE regexp_matches(line, '{_NOT_SPACE}') GROUP BY row)
    SELECT doc_id, n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, coalesce(lines.n, 0) AS n_dup_lines,
           coalesce(covered.n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
    FROM docs LEFT JOIN covered USING (row) LEFT JOIN lines USING (row)"""

NEAR_DUPLICATE_GROUPS = f"""WITH RECURSIVE {_build_ngram_ctes(_LOWERCASE_TEXT, _NOT_SPACE, 5)},
    shingles AS MATERIALIZED (
        SELECT *, count(*) OVER (PARTITION BY row) AS size
        FROM (SELECT DISTINCT row, run FROM runs WHERE start = 0 OR start + 5 <= n_words)),
    links AS MATERIALIZED (
        SELECT a.row AS a, b.row AS b
        FROM shingles AS a JOIN shingles AS b ON a.run = b.run AND a.row <> b.row
        GROUP BY a.row, b.row, a.size, b.size
        HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
    reached(row, doc_id) AS (
        SELECT row, doc_id FROM docs
        UNION SELECT links.b, reached.doc_id FROM reached JOIN links ON links.a = reached.row)
    SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
    FROM docs
    JOIN (SELECT row, min(doc_id) AS component_id FROM reached GROUP BY row) USING (row)
    LEFT JOIN (SELECT DISTINCT row, size FROM shingles) USING (row)"""
