"""Synthetic documents for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    "x",
    "  two  spaces   and\ttabs \r\n\x0b\x0c ",
    "no break em space",
    "ÉCOLE İstanbul straße ﬁn é",
    "漢字とかな、空白なし。" * 3,
    "🙂🙃 \x00 nul � \U0010ffff",
    "<s> </s> <unk> <0x41> <|endoftext|> <|STARTOFTEXT|>",
    "a▁b ▁ c▁",
    "12345 67.89 " + "-" * 70 + " " * 40 + "#*$%&|<>",
]


def random_words(seed: int, n_words: int) -> list[str]:
    """Generate random words. Sequences from different seeds share almost no bigrams."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aeioubdklmnrst", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]


def create_docs_df(spark: SparkSession, texts, partitions: int = 3) -> DataFrame:
    """Create a DataFrame from (doc_id, text) pairs or plain texts, which use their zero-based index as doc_id."""
    rows = [
        doc if isinstance(doc, tuple) else (index, doc)
        for index, doc in enumerate(texts)
    ]
    return create_df(spark, "doc_id bigint, text string", rows).repartition(partitions)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's own columns, plus one whose name needs quoting."""
    return df.withColumns(
        {name: lit("extra") for name in ("row", "count", "key", "odd.name", *names)}
    )


def get_executed_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
