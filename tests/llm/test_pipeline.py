from __future__ import annotations

from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from tests.llm.test_packing import assert_contiguous_packing
from tests.llm.test_quality import LABELS_SCHEMA, make_labelled_texts

SCHEMA = "doc_id long, text string, source string"
TRAINING_EXAMPLES = make_labelled_texts(0, 400)
ORIGINAL, EXACT_COPY, NEAR_COPY = 1000, 1001, 1002


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    text = generate_text(Random(9), 300)
    rows = [
        (doc_id, example, f"source {doc_id % 7 // 3}")
        for doc_id, (example, _) in enumerate(TRAINING_EXAMPLES)
    ]
    rows += [
        (ORIGINAL, text, None),
        (EXACT_COPY, text.replace("\n", " "), None),
        (NEAR_COPY, text.capitalize(), None),
    ]
    make_documents_df(spark, rows, SCHEMA).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(TRAINING_EXAMPLES)]
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


def test_stages_produce_expected_documents_and_match_end_to_end_run(
    spark, data_dir, tmp_path
):
    docs_df, ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage.append(
            sorted(
                row.doc_id
                for row in docs_df.collect()
                if "piece" not in row or row.piece == 0
            )
        )
    positive_ids = [
        doc_id for doc_id, (_, label) in enumerate(TRAINING_EXAMPLES) if label
    ]
    assert ids_by_stage[:3] == [
        [*positive_ids, ORIGINAL, EXACT_COPY, NEAR_COPY],
        [*positive_ids, ORIGINAL, NEAR_COPY],
        [*positive_ids, ORIGINAL],
    ]
    assert set(ids_by_stage[3]) < set(ids_by_stage[2]) and len(
        ids_by_stage[3]
    ) == pytest.approx(len(ids_by_stage[2]), rel=0.2)
    assert ids_by_stage[4] == ids_by_stage[3]

    pieces = corpus_pipeline.run(spark, data_dir).collect()
    assert (
        sorted(piece.doc_id for piece in pieces if piece.piece == 0) == ids_by_stage[4]
    )
    assert_contiguous_packing(pieces, 1024)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, stage):
    assert stage(spark, make_documents_df(spark, [], SCHEMA), data_dir).collect() == []
    docs_df = make_documents_df(
        spark,
        [(*row, (None, "a")[i % 2]) for i, row in enumerate(make_edge_case_rows())],
        SCHEMA,
    )
    result_df = stage(spark, docs_df, data_dir)
    if stage is corpus_pipeline.STAGES[-1][1]:
        assert result_df.where("piece = 0").count() == docs_df.count()
    else:
        rows = result_df.collect()
        assert (
            result_df.dtypes == docs_df.dtypes
            and rows
            and set(rows) <= set(docs_df.collect())
        )
