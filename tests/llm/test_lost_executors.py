import pytest

from tests.crashes import assert_consistent_on_stage_retry
from tillhouse.llm import queries
from tillhouse.llm.chat import WindowBudget, format_conversations


def chat_in_segments(spark, folder):
    turns = queries.read_table(spark, folder, "conversations")
    return format_conversations(turns, budget=WindowBudget(segment_turns=3))


@pytest.mark.parametrize(
    "query",
    [
        queries.line_dedup,
        queries.language_id,
        queries.token_counts,
        queries.license_scan,
        queries.quality_rules,
        queries.html_extraction,
        queries.benchmark_decontamination,
        queries.sentencepiece_round_trip,
        queries.near_dedup,
        chat_in_segments,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, test_data, query):
    assert_consistent_on_stage_retry(
        spark, lambda: query(spark, str(test_data / "sf0.001"))
    )
