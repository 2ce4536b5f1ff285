"""Tests for the five-stage pipeline from documents to packed sequences. The credential is fake."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from marketloom.llm.curriculum import mix_documents
from marketloom.sources.tables import Warehouse
from tests.llm.corpus import (
    MAX_ID,
    documents,
    make_edge_case_documents,
    plain_ids,
    generate_text,
)

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_applies_every_stage_and_skips_completed_stages_on_rerun(spark, tmp_path):
    text_with_secret = generate_text(22, 100) + " password = made_up_value"
    extra_rows = [
        (20, generate_text(20, 3000), "web"),
        (
            21,
            generate_text(20, 3000).replace("\n", " ").replace("a", "A") + " more",
            "books",
        ),
        (22, text_with_secret, "web"),
        (23, "buy now and save big " * 50, "web"),
    ]
    docs_df = documents(spark, make_edge_case_documents() + extra_rows)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    segments = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()

    warehouse = Warehouse(spark, f"{tmp_path}/out")
    assert all(
        warehouse.read(name).dtypes == docs_df.dtypes for name in STAGE_NAMES[:-1]
    )
    filtered, deduped, redacted, mixed = (
        warehouse.read(name).collect() for name in STAGE_NAMES[:-1]
    )
    expected_ids = Counter([None, -MAX_ID - 1, 1, 7, 7, 9, 20, 22, MAX_ID])
    assert Counter(row.doc_id for row in filtered) == expected_ids + Counter([1, 2, 21])
    assert Counter(row.doc_id for row in deduped) == expected_ids
    assert {row.text for row in redacted} == {
        row.text.replace("made_up_value", "[REDACTED]") for row in deduped
    }
    assert set(Counter(row.text for row in mixed).values()) == {1, 3}
    assert sum(segment.length for segment in segments) == sum(
        len(plain_ids(row.text)) for row in mixed
    )

    corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    assert [warehouse.table(name).current().number for name in STAGE_NAMES] == [1] * 5


def test_sequences_follow_curriculum_order(spark, tmp_path):
    docs_df = documents(
        spark, [(n, generate_text(n, 60), "abc"[n % 3]) for n in range(300)]
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    segments = (
        corpus_pipeline.run(spark, str(tmp_path)).orderBy("sequence_id").collect()
    )
    sampled_ids = [row.doc_id for row in mix_documents(docs_df).collect()]
    assert {segment.row_no: segment.doc_id for segment in segments} == dict(
        enumerate(sampled_ids)
    )
    row_numbers = [segment.row_no for segment in segments if segment.offset == 0]
    assert row_numbers == sorted(row_numbers)


def test_empty_input_returns_no_rows(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("name, rows", list(zip(STAGE_NAMES, [0, 1, 2, 0, 2])))
def test_stage_handles_duplicate_all_null_rows(spark, name, rows):
    nulls_df = documents(spark, [(None, None, None)] * 2)
    assert dict(corpus_pipeline.STAGES)[name](spark, nulls_df, "").count() == rows
