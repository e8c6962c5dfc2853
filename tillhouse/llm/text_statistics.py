"""Per-document text statistics, implemented as column expressions using built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    char,
    concat,
    concat_ws,
    get,
    least,
    length,
    lit,
    map_from_entries,
    map_values,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.expressions import let, array_slice

REPEAT_WINDOW = 8
MAX_COMMON_WORDS = 256
# Each non-whitespace character is assigned to the first matching class. Unmatched characters form an extra class.
CHARACTER_CLASSES = {
    "lower": r"[a-z\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    "upper": r"\p{L}",
    "digit": r"\p{N}",
    "symbol": r"[#*$%&|<>]",
    "exclamation": r"[!?]",
    "punctuation": r"\p{P}",
}
_WORD_PATTERN = r"\S+"


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def character_histogram(text: Column, words: Column) -> Column:
    """Count whitespace, then each character class. Matches are removed at each step so later passes scan less text."""

    def count_classes(chars: Column, patterns: list[str]) -> Column:
        if not patterns:
            return array(length(chars))
        return let(
            regexp_replace(chars, patterns[0] + "+", ""),
            lambda rest: concat(
                array(length(chars) - length(rest)), count_classes(rest, patterns[1:])
            ),
        )

    def build_histogram(chars: Column) -> Column:
        return array_prepend(
            count_classes(chars, list(CHARACTER_CLASSES.values())),
            length(text) - length(chars),
        )

    return let(concat_ws("", words), build_histogram)


def class_count(histogram: Column, name: str) -> Column:
    return histogram[["space", *CHARACTER_CLASSES].index(name)]


def word_histogram(words: Column, common_words: Column) -> Column:
    """Return the count of each word in `common_words`, followed by the total count of all other words.

    Each common word is encoded as a unique character, since searching a string is much faster than searching an array.
    """

    def count_codes(codes: Column, encoded: Column) -> Column:
        def count_code(code: Column) -> Column:
            return (
                octet_length(encoded) - octet_length(replace(encoded, code))
            ) / octet_length(code)

        return array_append(
            transform(codes, count_code).cast("array<int>"),
            size(words) - length(encoded),
        )

    def encode_and_count(code_by_word: Column) -> Column:
        encoded = concat_ws("", transform(words, lambda word: code_by_word[word]))
        return let(
            encoded,
            lambda encoded_text: count_codes(map_values(code_by_word), encoded_text),
        )

    code_by_word = map_from_entries(
        transform(common_words, lambda word, rank: struct(word, char(rank)))
    )
    return when(common_words.isNotNull(), let(code_by_word, encode_and_count))


def count_duplicate_lines(text: Column) -> Column:
    """Count non-blank lines that duplicate an earlier line."""
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by any window of `REPEAT_WINDOW` words that occurs more than once.

    A hash prefilter rules out most texts and most remaining windows. Candidates are then verified by exact comparison.
    """

    def count_from_hashes(hashes: Column) -> Column:
        n_covered = let(
            _verify_repeated_windows(words, _find_candidate_windows(hashes)),
            _count_covered_words,
        )
        return when(size(array_distinct(hashes)) < size(hashes), n_covered).otherwise(0)

    return let(_window_hashes(words), count_from_hashes)


def _window_hashes(words: Column) -> Column:
    """Hash the window starting at each word by combining two half-width windows. Trailing windows are shorter."""

    def combine_halves(halves: Column, width: int) -> Column:
        return let(
            halves,
            lambda arr: transform(
                arr, lambda half, i: xxhash64(half, get(arr, i + width))
            ),
        )

    hashes, width = words, 1
    while width < REPEAT_WINDOW:
        hashes, width = combine_halves(hashes, width), 2 * width
    return hashes


def _find_candidate_windows(hashes: Column) -> Column:
    """Return the start offsets of windows whose hashes share their upper 32 bits.

    The offset is packed into the lower 32 bits for fast sorting.
    """
    sorted_keys = sort_array(
        transform(hashes, lambda h, start: shiftleft(shiftright(h, 32), 32) + start)
    )
    candidates = _keep_adjacent_duplicates(
        sorted_keys, lambda packed: shiftright(packed, 32)
    )
    return transform(
        candidates, lambda packed: packed.bitwiseAND(0xFFFFFFFF).cast("int")
    )


def _verify_repeated_windows(words: Column, starts: Column) -> Column:
    """Return the sorted start offsets of windows with an exact duplicate. Short trailing windows never match."""

    def build_window(start: Column) -> Column:
        content = array_join(array_slice(words, start, start + REPEAT_WINDOW), " ")
        return struct(content.alias("content"), start.alias("start"))

    repeated = _keep_adjacent_duplicates(
        sort_array(transform(starts, build_window)), lambda w: w["content"]
    )
    return sort_array(repeated["start"])


def _keep_adjacent_duplicates(
    sorted_values: Column, key: Callable[[Column], Column]
) -> Column:
    def keep_duplicates(values: Column) -> Column:
        return F.filter(
            values,
            lambda x, i: key(x).isin(key(get(values, i - 1)), key(get(values, i + 1))),
        )

    return let(sorted_values, keep_duplicates)


def _count_covered_words(starts: Column) -> Column:
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
