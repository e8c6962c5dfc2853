"""Pack conversations into training windows that fit a token budget.

Window boundaries are chosen from prefix sums of per-turn token counts and always fall between turns. Later windows
start with the system turn and recent history. These repeated turns are context only: each assistant message
contributes to the loss in exactly one window.
"""

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    md5,
    sequence,
    struct,
)

from tillhouse.llm.chat_template import (
    ASSISTANT,
    BOS_TOKEN,
    SYSTEM,
    parse_turns,
    render_turn,
    unescape,
)
from tillhouse.llm.expressions import text_or_empty
from tillhouse.llm.piece_model import PieceModel
from tillhouse.llm.tasks import map_groups
from tillhouse.operators.joins import skew_join, union_all
from tillhouse.operators.series import RangePartitionedRows
from tillhouse.sources.scratch import materialize, materialize_and_count

_WINDOW_SCHEMA = (
    "conv_id bigint, first_turn bigint, n_turns int, n_repeated int, text string, "
    "loss_spans array<struct<start: int, stop: int>>, n_tokens bigint, over_budget boolean"
)
_DIGEST_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_windows bigint"
)


@dataclass(frozen=True)
class WindowBudget:
    """Per-window limits: `max_tokens` in total, with repeated history capped by `history_turns` and `history_tokens`.

    A new window also starts every `segment_turns` turns, so very long conversations can be split across tasks.
    """

    max_tokens: int = 2_048
    history_turns: int = 2
    history_tokens: int = 512
    segment_turns: int = 512

    def __post_init__(self):
        if not 0 <= self.history_turns < self.segment_turns:
            raise ValueError("the history must be shorter than a segment")


def format_conversations(
    turns: DataFrame,
    model_path: str | None = None,
    budget: WindowBudget = WindowBudget(),
) -> DataFrame:
    """Return one row per training window for the conversations in `turns` (`conv_id`, `turn`, `role`, `text`).

    A window's `text` has `n_repeated` context turns, then `n_turns` new turns starting at the zero-based `first_turn`.
    `loss_spans` are the character ranges [start, stop) of the new assistant messages. `n_tokens` is the total over all
    turns plus one for the BOS token. Turns are never split: if one does not fit alongside the system turn, the two
    form a window flagged `over_budget`. The system turn is the conversation's first turn, if it has that role.

    Null texts and roles are treated as empty, and null ids form one conversation. Null turn numbers sort last, ties
    are broken by role and text hash, and duplicate rows are kept as separate turns. Other columns are ignored.
    """
    turns = turns.select(
        struct(col("conv_id").cast("long").alias("id")).alias("conversation"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    segments = _assign_segments(turns, budget).select(
        "conversation.id", "segment", "turn", "role", "text", "is_context"
    )
    pack = partial(_pack_segment, PieceModel.load(model_path), budget)
    return map_groups(
        segments,
        ["id", "segment"],
        [desc("is_context"), *_turn_order()],
        pack,
        _WINDOW_SCHEMA,
    )


def digest_conversations(windows: DataFrame) -> DataFrame:
    """Compute per-conversation counts and checksums from `windows` to verify no turn or target was lost or duplicated.

    `turns_sha256` hashes each turn as role, newline, text, newline. `loss_sha256` hashes all text in the loss spans.
    Hashing is sequential, so a single task streams each conversation, keeping only a few windows in memory.
    """
    projected = windows.select(
        "conv_id", "first_turn", "n_repeated", "text", "loss_spans"
    )
    return map_groups(
        projected, ["conv_id"], ["first_turn"], _digest_conversation, _DIGEST_SCHEMA
    )


def choose_spans(
    token_counts: Sequence[int], first_new: int, has_system: bool, budget: WindowBudget
) -> Iterator[tuple[list[int], range]]:
    """Yield the context and new turn indices for each window. History is trimmed to fit the first new turn."""
    offsets = [0, *accumulate(token_counts)]
    start = first_new
    while start < len(token_counts):
        system = [0] if has_system and start > 0 else []
        capacity = budget.max_tokens - 1 - (token_counts[0] if system else 0)
        if capacity <= 0:
            # The system turn alone exhausts the budget. Emitting one window per turn would only duplicate it more.
            capacity = budget.max_tokens
        history_budget = max(
            0, min(budget.history_tokens, capacity - token_counts[start])
        )
        oldest = max(
            bisect_left(offsets, offsets[start] - history_budget),
            start - budget.history_turns,
            len(system),
        )
        stop = max(start + 1, bisect_right(offsets, offsets[oldest] + capacity) - 1)
        yield [*system, *range(oldest, start)], range(start, stop)
        start = stop


def _turn_order() -> list[Column]:
    return [asc_nulls_last("turn"), col("role"), md5("text")]


def _assign_segments(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn a `segment`, and copy in the earlier turns each segment needs, flagged with `is_context`."""
    size = budget.segment_turns

    def with_segment(df: DataFrame, segment: Column, is_context: bool) -> DataFrame:
        return df.select(
            *turns.columns,
            segment.alias("segment"),
            lit(is_context).alias("is_context"),
        )

    lengths = turns.groupBy("conversation").agg(
        floor((count("*") - 1) / size).alias("last_segment")
    )
    long_convs, n_long_convs = materialize_and_count(
        lengths.filter("last_segment > 0"), "long-conversations"
    )
    if not n_long_convs:
        return with_segment(turns, lit(0), False)
    ordered = RangePartitionedRows.of(
        skew_join(turns, long_convs, ["conversation"]), ["conversation"], _turn_order()
    )
    numbered = ordered.with_running_total("number", lit(1)).rows.withColumn(
        "number", col("number") - 1
    )
    numbered = materialize(numbered, "numbered-turns")
    segment = floor(col("number") / size)
    last_segment = col("last_segment")
    history = numbered.filter(
        (col("number") % size >= size - budget.history_turns) & (segment < last_segment)
    )
    system_turns = numbered.filter((col("number") == 0) & (col("role") == SYSTEM))
    return union_all(
        [
            with_segment(
                skew_join(turns, long_convs, ["conversation"], "left_anti"),
                lit(0),
                False,
            ),
            with_segment(numbered, segment, False),
            with_segment(history, segment + 1, True),
            with_segment(system_turns, explode(sequence(lit(1), last_segment)), True),
        ]
    )


def _pack_segment(
    model: PieceModel, budget: WindowBudget, key: tuple, rows: Iterator[tuple]
) -> Iterator[tuple]:
    conv_id, segment = key
    _, roles, texts, is_context = zip(*rows)
    n_context = sum(is_context)
    has_system = n_context > budget.history_turns if segment else roles[0] == SYSTEM
    rendered = list(map(render_turn, roles, texts))
    token_counts = [len(model.verbatim.encode("".join(turn))) for turn in rendered]
    for context_turns, new_turns in choose_spans(
        token_counts, n_context, has_system, budget
    ):
        parts = [BOS_TOKEN]
        length = len(BOS_TOKEN)
        loss_spans = []
        for i in (*context_turns, *new_turns):
            opening, body, closing = rendered[i]
            if i in new_turns and roles[i] == ASSISTANT:
                loss_spans.append(
                    (length + len(opening), length + len(opening) + len(body))
                )
            parts += opening, body, closing
            length += len(opening) + len(body) + len(closing)
        n_tokens = 1 + sum(token_counts[i] for i in (*context_turns, *new_turns))
        first_turn = segment * budget.segment_turns + new_turns.start - n_context
        over_budget = n_tokens > budget.max_tokens
        yield conv_id, first_turn, len(new_turns), len(context_turns), "".join(
            parts
        ), loss_spans, n_tokens, over_budget


def _digest_conversation(key: tuple, windows: Iterator[tuple]) -> Iterator[tuple]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for _, n_repeated, formatted, loss_spans in windows:
        for role, text in islice(parse_turns(formatted), n_repeated, None):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in loss_spans:
            target = unescape(formatted[span["start"] : span["stop"]])
            loss_hash.update(target.encode())
            loss_chars += len(target)
        formatted_chars += len(formatted)
        n_windows += 1
    yield *key, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, n_windows
