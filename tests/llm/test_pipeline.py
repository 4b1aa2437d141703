import pytest
import sentencepiece
from pyspark.sql.functions import length

import corpus_pipeline
from tests.compare import to_sorted_tuples
from tests.llm.texts import EDGE_CASE_ROWS, generate_prose
from warmtrace.llm.corpus import get_tokenizer_path
from warmtrace.llm.pieces import DEFAULT_MODEL
from warmtrace.scratch import materialize

ITEM = generate_prose(500, 25)
PASSAGE = generate_prose(501, 60)


@pytest.fixture
def folder(table, tmp_path):
    table("item_id long, text string", [(0, ITEM)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_removes_only_targeted_content(
    spark, corpus, folder, n_scratch_tables
):
    injected_rows = [
        (100, " ".join(f"{word}###" for word in generate_prose(100, 90).split())),
        (101, f"{generate_prose(101, 90)} {PASSAGE}"),
        (102, f"{generate_prose(101, 90)}\n\n{PASSAGE}"),
        (103, f"{PASSAGE} {generate_prose(103, 90)}"),
        (104, PASSAGE),
        (105, f"{generate_prose(105, 90)} {ITEM}"),
    ]
    docs_df, ids_by_stage = (
        corpus(EDGE_CASE_ROWS + injected_rows).withColumn(
            "n_chars", length("text").cast("long")
        ),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_df.dtypes
        ids_by_stage.append(
            [doc_id for (doc_id,) in to_sorted_tuples(docs_df, "doc_id")]
        )
        assert n_scratch_tables() == 2 * len(ids_by_stage)
    assert ids_by_stage == [
        [None, None, 7, 7, 8, 8, 10, 101, 102, 103, 104, 105],
        [None, None, 7, 8, 8, 10, 101, 103, 104, 105],
        [None, None, 7, 8, 8, 10, 101, 103, 105],
        [None, None, 7, 8, 8, 10, 101, 103],
    ]
    remaining_text = f" {generate_prose(103, 90)}"
    assert to_sorted_tuples(docs_df.filter("doc_id = 103"), "text", "n_chars") == [
        (remaining_text, len(remaining_text))
    ]

    encoded_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder).collect()
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(DEFAULT_MODEL)
    )
    assert sorted(
        (tokenizer.decode(row.ids),) for row in encoded_rows
    ) == to_sorted_tuples(docs_df, "text")
    assert all(row.round_trips for row in encoded_rows)


def test_empty_input_returns_no_rows_and_keeps_only_final_scratch_table(
    spark, corpus, folder, n_scratch_tables
):
    corpus([]).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
    assert n_scratch_tables() == 1
