"""Tests that each corpus pipeline stage processes the output of the previous stage."""

import sentencepiece

import corpus_pipeline
from stationcast.llm.queries import piece_model_path
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_tuples,
)
from tests.support.tables import write_parquet

BENCHMARK_ITEM = generate_text(30, "item")


def write_data_folder(spark, data_dir, rows):
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    write_parquet(
        data_dir / "benchmark.parquet",
        "item_id bigint, text string",
        [(1, BENCHMARK_ITEM)],
    )
    return str(data_dir)


def test_each_stage_filters_expected_documents(spark, tmp_path, monkeypatch):
    texts = {n: generate_text(200, n) for n in range(1, 8)}
    footer = "\nsubscribe to our letter"
    rows = [
        (1, texts[1] + footer),
        (2, texts[2] + footer),
        (3, texts[3].upper()),
        (4, texts[1]),
        (5, replace_words(texts[2], [100], 5)),
        (6, f"{texts[6]} {replace_words(BENCHMARK_ITEM, range(3, 30, 7), 6)}"),
        (7, texts[7]),
    ]
    data_dir = write_data_folder(spark, tmp_path, rows + make_edge_case_rows())
    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs_df, sf_dir):
            stage_inputs.append(docs_df.toArrow())
            return stage(spark, docs_df, sf_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    encoded_rows = collect_sorted_tuples(
        corpus_pipeline.run(spark, data_dir), "doc_id", "token_ids"
    )

    doc_ids_by_stage = [
        sorted(set(table["doc_id"].to_pylist()) & set(texts)) for table in stage_inputs
    ]
    assert doc_ids_by_stage[1:] == [
        [1, 2, 4, 5, 6, 7],
        [1, 2, 5, 6, 7],
        [1, 2, 6, 7],
        [1, 2, 7],
    ]
    assert all(table.schema == stage_inputs[0].schema for table in stage_inputs)
    cleaned_rows = collect_sorted_tuples(
        stage_inputs[-1].select(["doc_id", "text", "n_chars"])
    )
    assert cleaned_rows[:2] == [
        (1, rows[0][1], len(rows[0][1])),
        (2, texts[2], len(texts[2])),
    ]
    assert [doc_id for doc_id, _, _ in cleaned_rows[3:]] == [
        9005,
        9006,
        9007,
        9020,
        9021,
        None,
    ]
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=piece_model_path()
    )
    assert encoded_rows == sort_rows(
        (doc_id, reference_tokenizer.encode(text)) for doc_id, text, _ in cleaned_rows
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [])).count() == 0
    )
