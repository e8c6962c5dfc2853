"""Deduplication of multi-line passages by content-defined chunking, using only built-in Spark functions.

Each gap between two lines gets a rolling hash of the surrounding lines, and becomes a chunk boundary if its hash is
a local minimum. Such a boundary depends only on a few nearby lines, so a passage is chunked the same way wherever
it appears. A gap whose hash is unique in the corpus is also a boundary, since no duplicate chunk can span it. This
keeps the ends of a passage from sharing a chunk with the lines around it.

Chunks have at least two lines, three on average. A single chunking can miss a short passage, so each text is
chunked several times with different hash seeds.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    flatten,
    get,
    inline,
    isnull,
    length,
    lit,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.expressions import let, array_slice, index_range
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, n_chunkings: int = 4, min_chars: int = 20
) -> DataFrame:
    """Return every row of `docs`, removing from `text` any chunk that is byte-identical to one earlier in the corpus.

    Adds `n_chunks_removed`, `n_lines_removed` and `removed`, the chunks' zero-based line ranges [start, stop), which
    may overlap. A line's first occurrence in the lowest `doc_id` is always kept. `window` is the number of lines
    covered by the rolling hash. A higher `n_chunkings` catches shorter passages, at the cost of more chunks. Chunks
    with fewer than `min_chars` characters, such as blank lines, repeat by chance and are kept.

    Null, empty and single-line texts are returned unchanged, and the cost per text is linear in its length. Rows with
    the same id and text count as one document and get the same result. Ties on id are broken by text hash, and null
    ids sort last. Other columns pass through.

    Only rolling hashes are counted, and a chunk is compared byte for byte only if all of its hashes repeat. Both steps
    use map-side aggregation, so even a chunk shared by a third of the corpus shuffles just one row per task.
    """
    # Wrapping the row in an array gives both joins below the same input, so Spark reuses one shuffle of the corpus.
    wrapped_docs = docs.select(
        _document_key().alias("document"), array(struct("*")).alias("row")
    )
    row = element_at("row", 1)

    # Compute the key in a separate select to avoid rehashing the full text for each gap.
    keyed = docs.select(_document_key().alias("document"), "text")
    gaps = keyed.select(
        "document",
        posexplode(_rolling_hashes(col("text"), window)).alias("line", "hash"),
    )
    repeated_gaps = _find_repeated_gaps(
        materialize(gaps.filter("line > 0"), "line-gaps")
    )
    candidates = repeated_gaps.select(
        "document", _build_chunks(col("gaps"), n_chunkings).alias("chunks")
    )
    candidates = materialize(candidates, "suspect-chunks")
    with_text = wrapped_docs.join(candidates.hint("shuffle_hash"), "document")
    retained = _find_retained_chunks(
        with_text.select("document", "chunks", row["text"].alias("text")), min_chars
    )
    removals = candidates.join(retained, "document", "left").select(
        "document", _subtract_chunks(col("chunks"), col("originals")).alias("removed")
    )

    removed = coalesce("removed", array().cast("array<bigint>"))
    ranges = transform(
        removed,
        lambda chunk: struct(
            _chunk_start(chunk).alias("start"), _chunk_stop(chunk).alias("stop")
        ),
    )
    cleaned = (
        row.withField(
            "text",
            when(size(removed) > 0, _remove_chunks(row["text"], removed)).otherwise(
                row["text"]
            ),
        )
        .withField("n_chunks_removed", size(removed).cast("long"))
        .withField("n_lines_removed", size(_chunk_line_indices(removed)).cast("long"))
        .withField("removed", ranges)
    )
    return wrapped_docs.join(removals.hint("shuffle_hash"), "document", "left").select(
        inline(array(cleaned))
    )


def _find_repeated_gaps(gaps: DataFrame) -> DataFrame:
    """Return each document's sorted `gaps` whose hash also occurs elsewhere. Duplicate rows count as one location."""
    location = xxhash64("document", "line")
    hashes = (
        gaps.groupBy("hash")
        .agg((F.min(location) < F.max(location)).alias("repeats"))
        .filter("repeats")
        .select("hash")
    )
    repeated_gaps = skew_join(
        gaps, materialize(hashes, "repeated-hashes"), ["hash"], "left_semi"
    )
    return repeated_gaps.groupBy("document").agg(
        sort_array(collect_set(struct("line", "hash"))).alias("gaps")
    )


def _find_retained_chunks(candidates: DataFrame, min_chars: int) -> DataFrame:
    """Return each document's chunks that are shorter than `min_chars` or are the first occurrence of their content."""

    def attach_content(lines: Column) -> Column:
        return transform(
            "chunks",
            lambda chunk: struct(
                chunk.alias("chunk"),
                array_join(_slice_by_chunk(lines, chunk), "\n").alias("content"),
            ),
        )

    contents = candidates.select(
        "document", inline(let(split("text", "\n"), attach_content))
    )
    location = struct("document", "chunk")
    n_gaps = _chunk_stop(col("chunk")) - _chunk_start(col("chunk")) - 1
    short_chunk_key = when(length("content") - n_gaps < min_chars, location)
    first_occurrences = (
        contents.groupBy("content", short_chunk_key)
        .agg(F.min(location).alias("first"))
        .select("first.*")
    )
    return first_occurrences.groupBy("document").agg(
        collect_list("chunk").alias("originals")
    )


def _rolling_hashes(text: Column, window: int) -> Column:
    """Compute a cyclic polynomial hash (buzhash) of the surrounding lines for the gap before each line."""

    def hash_window(hashes: Column, gap: Column) -> Column:
        window_hashes = (
            coalesce(get(hashes, gap - window // 2 + offset), lit(0))
            for offset in range(window)
        )
        return reduce(
            lambda acc, line: _rotate_left(acc).bitwiseXOR(line), window_hashes
        )

    line_hashes = transform(split(text, "\n"), _line_hash)
    return let(
        line_hashes,
        lambda hashes: transform(hashes, lambda _, gap: hash_window(hashes, gap)),
    )


def _build_chunks(gaps: Column, n_chunkings: int) -> Column:
    """Build a text's distinct chunks across all seeds from its repeated gaps. All other gaps are chunk boundaries."""

    def chunk_with_seed(seed: Column) -> Column:
        seeded = transform(gaps, lambda gap: xxhash64(gap["hash"], seed))
        return let(
            gaps["line"],
            lambda lines: let(
                seeded,
                lambda hashes: let(
                    _non_boundary_gaps(lines, hashes), _merge_consecutive_gaps
                ),
            ),
        )

    return array_distinct(
        flatten(transform(lit(list(range(n_chunkings))), chunk_with_seed))
    )


def _non_boundary_gaps(gaps: Column, hashes: Column) -> Column:
    """Return the gaps that are not local minima. Gaps at either end of a run are always kept, so no line is isolated."""

    def is_boundary(i: Column) -> Column:
        is_local_min = (hashes[i] < get(hashes, i - 1)) & (
            hashes[i] <= get(hashes, i + 1)
        )
        return _is_consecutive(gaps, i, -1) & _is_consecutive(gaps, i, 1) & is_local_min

    return F.filter(gaps, lambda _, i: ~is_boundary(i))


def _merge_consecutive_gaps(gaps: Column) -> Column:
    """Merge each run of consecutive gaps into a chunk, from the line before the first to the line after the last."""
    run_starts = F.filter(gaps, lambda _, i: ~_is_consecutive(gaps, i, -1))
    run_ends = F.filter(gaps, lambda _, i: ~_is_consecutive(gaps, i, 1))
    return zip_with(
        run_starts, run_ends, lambda first, last: _encode_chunk(first - 1, last + 1)
    )


def _is_consecutive(gaps: Column, index: Column, step: int) -> Column:
    return get(gaps, index + step).eqNullSafe(gaps[index] + step)


def _rotate_left(value: Column) -> Column:
    return let(
        value, lambda bits: shiftleft(bits, 1).bitwiseOR(shiftrightunsigned(bits, 63))
    )


def _line_hash(line: Column) -> Column:
    return xxhash64(line)


def _remove_chunks(text: Column, chunks: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(index_range(0, size(lines)), _chunk_line_indices(chunks)),
            lambda line: lines[line],
        )

    return array_join(let(split(text, "\n"), filter_lines), "\n")


def _chunk_line_indices(chunks: Column) -> Column:
    return array_distinct(
        flatten(
            transform(
                chunks,
                lambda chunk: index_range(_chunk_start(chunk), _chunk_stop(chunk)),
            )
        )
    )


def _subtract_chunks(chunks: Column, others: Column) -> Column:
    return sort_array(coalesce(array_except(chunks, others), chunks))


def _document_key() -> Column:
    """Build the key used to identify and sort documents."""
    return struct(
        isnull("doc_id").alias("no_id"), "doc_id", xxhash64("text").alias("text_hash")
    )


def _encode_chunk(start: Column, stop: Column) -> Column:
    """Pack a line range into a long, because Spark's array set functions run in linear time only on atomic types.

    They hash a long by XORing its halves, so the low 32 bits hold the length: start and stop would cancel out.
    """
    return shiftleft(start.cast("long"), 32) + (stop - start)


def _slice_by_chunk(lines: Column, chunk: Column) -> Column:
    return array_slice(lines, _chunk_start(chunk), _chunk_stop(chunk))


def _chunk_start(chunk: Column) -> Column:
    return shiftright(chunk, 32).cast("int")


def _chunk_stop(chunk: Column) -> Column:
    return _chunk_start(chunk) + chunk.bitwiseAND(0xFFFFFFFF).cast("int")
