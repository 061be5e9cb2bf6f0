"""Test the corpus pipeline. All low-quality and toxic texts are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from jobledger.llm.vocabularies import BYTE_BPE, read_tokenizer
from tests.llm.support import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
)

BENCHMARK_ITEM = generate_text(900, 40)
FOOTER = "\nall rights reserved\nsubscribe today"


def write_tables(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.sql(f"SELECT 1L item_id, '{BENCHMARK_ITEM}' text").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    spark.sql("SELECT 1L doc_id, 0 toxic").write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    clean_docs = {id_: generate_text(id_, 150) for id_ in range(60)}
    clean_docs[0] += FOOTER
    clean_docs[3] = "\n".join(generate_text(300 + line, 40) for line in range(8))
    injected_docs = {
        **{100 + n: generate_text(100 + n, 90).replace(" ", "### ") for n in range(5)},
        **{110 + n: f"idiot {generate_text(110 + n, 90)} moron scum" for n in range(5)},
        120: clean_docs[1],
        121: generate_text(121, 150) + FOOTER,
        130: f"{clean_docs[2]} changed",
        131: clean_docs[3].replace("\n", " changed\n", 1),
        132: clean_docs[3].replace("\n", " altered\n", 2),
        140: f"{generate_text(140, 100)} {BENCHMARK_ITEM}",
    }
    data_dir = write_tables(spark, tmp_path, (clean_docs | injected_docs).items())
    docs_df, removed_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        input_df, docs_df = docs_df, spark.read.parquet(f"{data_dir}/{name}")
        assert docs_df.dtypes == input_df.dtypes
        removed_ids[name] = [
            id_
            for (id_,) in collect_sorted_rows(
                input_df.join(docs_df, "doc_id", "anti"), "doc_id"
            )
        ]
    assert removed_ids == {
        "quality": [*range(100, 105), *range(110, 115)],
        "line_dedup": [120],
        "near_dedup": [130, 131, 132],
        "decontamination": [140],
    }

    tokenizer = Tokenizer.from_buffer(read_tokenizer(BYTE_BPE))
    actual = collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir), "doc_id", "ids", "lossless"
    )
    decoded_texts = {
        id_: tokenizer.decode(np.frombuffer(ids, "<u4").tolist())
        for id_, ids, _ in actual
    }
    assert decoded_texts == clean_docs | {121: generate_text(121, 150)} and all(
        row[2] for row in actual
    )


@pytest.mark.parametrize("rows", [[], make_edge_case_rows(2000)], ids=["empty", "odd"])
def test_pipeline_handles_edge_case_and_empty_inputs(spark, tmp_path, rows):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, rows))
    ids = [row[0] for row in collect_sorted_rows(result_df)]
    assert not {0, 1, 2} & set(ids)
    assert (ids.count(3), ids.count(4), ids.count(None)) == (
        (2, 1, 1) if rows else (0, 0, 0)
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_handle_unfiltered_edge_case_rows(
    spark, tmp_path, name, stage
):
    """IDs 5 and 6 are duplicates in the stored table, but their stored text is absent from the input rows."""
    rows = make_edge_case_rows(2000)
    data_dir = write_tables(spark, tmp_path, [(5, BENCHMARK_ITEM), (6, BENCHMARK_ITEM)])
    result_df = stage(spark, documents(spark, rows), data_dir)
    expected = set(rows) if name == "near_dedup" else rows
    assert collect_sorted_rows(result_df, "doc_id") == sort_rows(
        row[:1] for row in expected
    )
    if name != "bpe":
        assert collect_sorted_rows(result_df, "doc_id", "text") == sort_rows(expected)
