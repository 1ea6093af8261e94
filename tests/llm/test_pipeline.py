"""Tests for the corpus pipeline, per stage and end to end."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from farelake.llm import queries
from farelake.storage import ScratchSpace
from tests.llm.samples import EDGE_CASE_ROWS, prose


def test_stage_outputs_on_sample_corpus(spark, data_dir, corpus, plain_ids):
    docs_df, scratch = queries.read_table(spark, data_dir, "documents"), ScratchSpace(
        spark, "test"
    )
    schema = docs_df.schema
    ids_by_stage = [set(corpus)]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.schema == schema
        docs_df = scratch.keep(stage(spark, docs_df, data_dir))
        ids_by_stage.append({row.doc_id for row in docs_df.select("doc_id").collect()})
    assert (
        ids_by_stage[0]
        > ids_by_stage[1]
        > ids_by_stage[2]
        > ids_by_stage[3]
        == ids_by_stage[4]
    )

    quality_labels = dict(
        queries.read_table(spark, data_dir, "labels").drop("toxic").collect()
    )
    high_quality_ids = {doc_id for doc_id, label in quality_labels.items() if label}
    assert len(high_quality_ids - ids_by_stage[1]) <= 0.01 * len(high_quality_ids)
    assert len(ids_by_stage[2] & quality_labels.keys() - high_quality_ids) <= 2
    assert len({corpus[doc_id] for doc_id in ids_by_stage[3]}) == len(ids_by_stage[3])
    n_tokens = sum(len(plain_ids(corpus[doc_id])) for doc_id in ids_by_stage[3])
    assert docs_df.selectExpr("sum(length)", "sum(length(ids))").first() == (
        n_tokens,
        4 * n_tokens,
    )


def write_data_folder(docs_df, folder):
    docs_df.write.parquet(str(folder / "documents.parquet"))
    labels = {"doc_id": [6, 4, None], "quality": [1, None, 0]}
    pq.write_table(pa.table(labels), folder / "labels.parquet")
    return str(folder)


def run_pipeline(docs_df, folder):
    return corpus_pipeline.run(docs_df.sparkSession, write_data_folder(docs_df, folder))


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_classifier", []),
        ("quality_rules", [1, 2, 3, 4, 5]),
        ("near_duplicates", [6, 7]),
    ],
)
def test_filter_stages_handle_edge_case_rows(spark, odd_docs, tmp_path, name, dropped):
    filtered_df = dict(corpus_pipeline.STAGES)[name](
        spark, odd_docs, write_data_folder(odd_docs, tmp_path)
    )
    before = Counter(odd_docs.collect())
    after = Counter(filtered_df.collect())
    assert filtered_df.columns == odd_docs.columns
    assert after <= before
    assert sorted(row.doc_id for row in (before - after).elements()) == dropped


def test_packing_stage_handles_edge_case_rows(spark, odd_docs, tmp_path, plain_ids):
    expected = Counter()
    for doc_id, text in EDGE_CASE_ROWS:
        expected[doc_id] += len(plain_ids(text))
    packed_df = corpus_pipeline.pack_sequences(spark, odd_docs, str(tmp_path))
    assert dict(packed_df.groupBy("doc_id").sum("length").collect()) == expected


def test_cli_writes_padded_sequences(spark, frame, tmp_path, plain_ids):
    # Synthetic text, deliberately corrupted with an invalid UTF-8 byte.
    text = prose(60).encode() + b" \xff"
    docs_df = frame("doc_id long, text binary", (1, text), (2, text))
    input_dir = write_data_folder(
        docs_df.selectExpr("doc_id", "string(text) AS text"), tmp_path
    )
    corpus_pipeline.main(["--data", input_dir, "--output", str(tmp_path / "sequences")])
    (sequence,) = spark.read.parquet(str(tmp_path / "sequences")).collect()
    ids = plain_ids(text.decode(errors="replace"))
    assert np.frombuffer(sequence.ids, "<u4").tolist() == ids + [0] * (1024 - len(ids))


def test_handles_edge_case_rows(odd_docs, tmp_path, plain_ids):
    token_counts = dict(
        run_pipeline(odd_docs, tmp_path).groupBy("doc_id").sum("length").collect()
    )
    assert token_counts == {
        n: len(plain_ids(text))
        for n, text in EDGE_CASE_ROWS
        if n in (6, None, -(2**62))
    }


def test_handles_empty_input(docs_of, tmp_path):
    assert run_pipeline(docs_of(), tmp_path).collect() == []
