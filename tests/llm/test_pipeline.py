import numpy as np

import corpus_pipeline
from footfall.llm import queries
from tests.llm.corpus import (
    make_documents_df,
    get_reference_encoder,
    make_edge_case_rows,
    generate_text,
)


def run_pipeline(spark, data_dir, rows):
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = make_documents_df(spark, [(0, generate_text(70, 30))]).selectExpr(
        "doc_id AS item_id", "text"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(data_dir))


def test_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    injected_rows = [
        (100, generate_text(100, 200)),
        (101, generate_text(100, 200) + " and more"),
        (102, "buy now " * 100),
        (103, f"{generate_text(103, 100)} {generate_text(70, 30)}"),
        # This is a fake password used only for testing.
        (104, f"{generate_text(104, 100)} password=k3Jx9vQ2mZ"),
    ]
    pieces = (
        run_pipeline(spark, tmp_path, [*make_edge_case_rows(), *injected_rows])
        .orderBy("doc_id", "start")
        .collect()
    )
    assert [piece.doc_id for piece in pieces if piece.start == 0] == [
        None,
        -5,
        4,
        50,
        60,
        100,
        104,
    ]
    redacted_token_ids = np.frombuffer(
        b"".join(piece.ids for piece in pieces if piece.doc_id == 104), "<u4"
    ).tolist()
    assert redacted_token_ids == [
        *get_reference_encoder(queries.TRAINING_TOKENIZER)(
            f"{generate_text(104, 100)} password=[SECRET]"
        ),
        2,
    ]


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []).collect() == []
