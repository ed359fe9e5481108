import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import documents, count_ids, edge_case_rows
from tests.llm.test_packing import count_sequences
from tests.llm.test_simhash import reference_groups
from tests.support import stopping


def test_pipeline_resumes_after_crash_and_applies_all_stages(
    spark, tables, sample_texts, encode, tmp_path
):
    with stopping("near_duplicates"):
        corpus_pipeline.run(spark, tables, str(tmp_path))
    checkpoint_files = sorted((tmp_path / "quality").iterdir())
    pieces = corpus_pipeline.run(spark, tables, str(tmp_path)).collect()
    assert sorted((tmp_path / "quality").iterdir()) == checkpoint_files

    stage_outputs = [
        pq.read_table(tmp_path / name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert {tuple(table.column_names) for table in stage_outputs} == {
        ("doc_id", "text", "lang", "source", "n_chars")
    }
    non_toxic, high_quality, deduplicated, decontaminated = (
        set(table["doc_id"].to_pylist()) for table in stage_outputs
    )
    assert set(sample_texts) > non_toxic > high_quality > deduplicated > decontaminated

    labels = pq.read_table(f"{tables}/labels.parquet").to_pylist()
    label_matches = [
        (row["doc_id"] in high_quality) == (row["quality"] == 1 and row["toxic"] == 0)
        for row in labels
    ]
    assert sum(label_matches) > 0.96 * len(labels)
    assert deduplicated == {
        group
        for _, _, group in reference_groups(
            {doc_id: sample_texts[doc_id] for doc_id in high_quality}
        )
    }
    benchmark_texts = pq.read_table(f"{tables}/benchmark.parquet")["text"].to_pylist()
    assert decontaminated == {
        doc_id
        for doc_id in deduplicated
        if not any(text in sample_texts[doc_id] for text in benchmark_texts)
    }

    n_tokens = sum(len(encode(sample_texts[doc_id])) + 1 for doc_id in decontaminated)
    assert {piece.doc_id for piece in pieces} == decontaminated and sum(
        len(piece.ids) for piece in pieces
    ) == 4 * n_tokens
    assert count_sequences(pieces, 2048) < 1.01 * n_tokens / 2048


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, data_dir, name, stage):
    docs = documents(spark, edge_case_rows(), clashing=True)
    result_df = stage(spark, docs, str(data_dir / "sf0.001"))
    if name == "packing":
        assert count_ids(result_df.where("piece = 0")) == count_ids(docs)
    else:
        assert result_df.dtypes == docs.dtypes and count_ids(result_df) <= count_ids(
            docs
        )


def test_pipeline_handles_empty_input(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{tables}/{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
