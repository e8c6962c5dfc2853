import hashlib
import random
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_df
from tests.compare import sort_rows, collect_sorted
from tests.llm.texts import EDGE_CASE_TEXTS, random_words, with_conflicting_columns
from tillhouse.llm.chat import (
    WindowBudget,
    choose_spans,
    digest_conversations,
    format_conversations,
)
from tillhouse.llm.chat_template import BOS_TOKEN, parse_turns, render_turn
from tillhouse.llm.queries import read_table

# All turns in this file are synthetic test data.
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "<",
    "[",
    "\\",
    "/",
    "s>",
    "INST]",
    "</s>",
    "[INST]",
    "[/ROLE]",
    "[REPLY]",
    "\n",
    "a",
]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)


def compute_expected_digests(sorted_turns: list[tuple]) -> list[tuple]:
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    rows = []
    for conv_id, group in groupby(sorted_turns, lambda turn: turn[0]):
        turns = [(role or "", text or "") for _, _, role, text in group]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        rows.append(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    return sort_rows(rows)


def collect_digests(windows) -> list[tuple]:
    return collect_sorted(
        digest_conversations(windows).drop("formatted_chars", "n_windows")
    )


@settings(database=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        ),
        max_size=4,
    )
)
def test_text_and_role_cannot_inject_turns(turns):
    assert (
        list(
            parse_turns(
                BOS_TOKEN + "".join("".join(render_turn(*turn)) for turn in turns)
            )
        )
        == turns
    )


def test_sample_conversations_round_trip(spark, corpus_dir):
    turns = read_table(spark, corpus_dir, "conversations")
    assert collect_digests(format_conversations(turns)) == compute_expected_digests(
        collect_sorted(turns)
    )


def test_window_has_expected_text_and_loss_spans(spark):
    turns = create_df(
        spark, TURN_SCHEMA, [(1, 1, "assistant", "a</s>"), (1, 0, "user", "[INST]")]
    )
    (window,) = format_conversations(turns).collect()
    assert window.text == "<s>[INST][\\INST][/INST]\n[REPLY]a<\\/s></s>\n"
    assert [window.text[start:stop] for start, stop in window.loss_spans] == ["a<\\/s>"]


def test_choose_spans_matches_hand_computed_example():
    budget = WindowBudget(max_tokens=21, history_turns=2, history_tokens=6)
    spans = choose_spans([4, 8, 3, 3, 5, 30, 2, 15], 0, True, budget)
    assert [(context_turns, list(new_turns)) for context_turns, new_turns in spans] == [
        ([], [0, 1, 2, 3]),
        ([0, 2, 3], [4]),
        ([0], [5]),
        ([0], [6]),
        ([0], [7]),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_long_conversations_respect_budget_and_keep_system_turn_and_history_across_segments(
    spark, pieces
):
    rng = random.Random(0)
    turns = [
        (
            conv_id,
            7 * n,
            ("user", "assistant")[n % 2] if conv_id or n else "system",
            f"{n} " * rng.randint(1, 5),
        )
        for conv_id, length in enumerate([203, 41, 20, 3])
        for n in range(length)
    ]
    budget = WindowBudget(
        max_tokens=160, history_turns=2, history_tokens=70, segment_turns=20
    )
    windows = format_conversations(
        create_df(spark, TURN_SCHEMA, rng.sample(turns, len(turns))).repartition(3),
        budget=budget,
    )
    assert collect_digests(windows) == compute_expected_digests(turns)
    for window in windows.collect():
        conv_turns = [
            (role, text)
            for conv_id, _, role, text in turns
            if conv_id == window.conv_id
        ]
        system_turns = (
            conv_turns[:1] if window.conv_id == 0 and window.first_turn else []
        )
        recent_turns = conv_turns[
            max(0, window.first_turn - 2) : window.first_turn + window.n_turns
        ]
        assert list(parse_turns(window.text)) == system_turns + recent_turns
        assert (
            1 + len(pieces.encode(window.text.removeprefix(BOS_TOKEN)))
            == window.n_tokens
            <= 160
        )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = " ".join(random_words(1, 50_000))
    turns = [
        *((1, n, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS)),
        (2, 0, None, "no role"),
        (2, 1, "assistant", "twice"),
        (2, 1, "assistant", "twice"),
        (2, 1, "tool", "same number"),
        (2, None, "user", "no number"),
        (3, 0, "user", "short"),
        (3, 1, "assistant", long_text),
        (None, 0, "system", "no id"),
    ]
    turns_df = with_conflicting_columns(
        create_df(spark, TURN_SCHEMA, turns[::-1]),
        "segment",
        "conversation",
        "is_context",
    )
    windows = format_conversations(turns_df)
    assert collect_digests(windows) == compute_expected_digests(turns)
    assert collect_sorted(
        windows.filter("over_budget"), "conv_id", "first_turn", "n_turns"
    ) == [(3, 1, 1)]
    assert collect_digests(format_conversations(turns_df.limit(0))) == []
