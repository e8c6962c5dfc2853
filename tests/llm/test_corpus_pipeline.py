import corpus_pipeline
from tests.builders import create_df
from tests.llm.texts import with_conflicting_columns
from tillhouse.llm.queries import read_table


def test_each_stage_takes_effect_and_clean_documents_pass_unchanged(
    spark, corpus_dir, tmp_path, pieces
):
    sample_df = read_table(spark, corpus_dir, "documents")
    words = " ".join(
        row.text for row in sample_df.filter("lang = 'de'").orderBy("doc_id").collect()
    ).split()

    def make_text(offset: int, n_lines: int = 1) -> str:
        doc_words = words[offset::40][:120]
        return "\n".join(" ".join(doc_words[line::n_lines]) for line in range(n_lines))

    clean_texts = {
        doc_id: make_text(doc_id, 1 + doc_id % 3) for doc_id in range(12)
    } | {12: make_text(12, 20)}
    dirty_rows = [
        (20, None),
        (21, "1234 5678"),
        (22, make_text(22) + "\n" + clean_texts[12]),
        (23, clean_texts[12]),
        (24, clean_texts[0] + " und"),
        (3, clean_texts[3]),
        (25, f"{make_text(25)} {make_text(30)}"),
    ]
    rows = [
        (doc_id, text, "de", "made-up", len(text or ""))
        for doc_id, text in [*clean_texts.items(), *dirty_rows]
    ]
    docs = with_conflicting_columns(
        create_df(spark, sample_df.schema, rows),
        "others",
        "removed",
        "kept",
        "leaks",
        "score",
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, "item_id bigint, text string", [(1, make_text(30))]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    decoded = {row.doc_id: pieces.decode(row.ids) for row in result}
    assert sorted(row.doc_id for row in result) == [*clean_texts, 22]
    assert all(
        row.n_chars == len(decoded[row.doc_id]) and row.removed == row.kept == "extra"
        for row in result
    )
    deduplicated_text = decoded.pop(22)
    assert decoded == clean_texts
    assert (
        deduplicated_text.startswith(make_text(22))
        and deduplicated_text.count("\n") < 10
    )


def test_stages_preserve_schema_of_empty_input(spark, corpus_dir):
    docs = read_table(spark, corpus_dir, "documents").limit(0)
    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    for _, stage in cleaning_stages:
        result = stage(spark, docs, corpus_dir)
        assert (result.dtypes, result.collect()) == (docs.dtypes, [])
    assert encode(spark, docs, corpus_dir).collect() == []
