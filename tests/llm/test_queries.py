"""The named queries and the pipeline on the sample tables."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from linemill.llm import queries, sql
from linemill.llm.tables import save
from tests.event_log import EventLog
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edit_words, generate_text
from tests.support import assert_matches_sql


@pytest.fixture
def tables(data_root):
    return data_root / "sf0.01"


def test_warc_round_trip_matches_sql(spark, tables):
    assert_matches_sql(
        queries.warc_round_trip(spark, str(tables)), tables, sql.WARC_ROUND_TRIP
    )


def test_substring_dedup_matches_sql(spark, tables):
    assert_matches_sql(
        queries.substring_dedup(spark, str(tables)), tables, sql.SUBSTRING_DEDUP
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_classifier_accuracy_on_held_out_labels(spark, tables, query, label):
    labels_df = spark.read.parquet(str(tables / "labels.parquet"))
    predictions = (
        query(spark, str(tables)).where("held_out").join(labels_df, "doc_id").collect()
    )
    assert sum(row.predicted == row[label] for row in predictions) > 0.95 * len(
        predictions
    )


@pytest.mark.parametrize("query", [queries.credential_scan, queries.curriculum_mix])
def test_native_queries_use_no_python_operators(spark, tables, query):
    with EventLog(spark).recording() as metrics:
        rows = query(spark, str(tables)).collect()
    assert len(rows) == spark.read.parquet(str(tables / "documents.parquet")).count()
    assert not [
        op
        for op in metrics.operators
        if any(s in op for s in ("Python", "Arrow", "Pandas"))
    ]


def test_each_pipeline_stage_produces_expected_output(spark):
    clean = [(n, generate_text(n, 100), "ab"[n % 2]) for n in range(20)]
    # The password is a dummy value.
    credential_doc = (20, f"{generate_text(20, 100)} password=made-up-value", None)
    duplicates = [
        clean[0],
        (21, clean[1][1], "a"),
        (22, edit_words(clean[2][1], 50), "b"),
    ]
    low_quality = [
        (30 + n, text, "a")
        for n, text in enumerate(["spam " * 50_000, *EDGE_CASE_TEXTS])
    ]
    docs_df = documents(
        spark,
        [
            *clean,
            credential_doc,
            (None, generate_text(23, 100), "a"),
            *duplicates,
            *low_quality,
        ],
    )

    columns, results = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = save(stage(spark, docs_df, ""), name)
        results.append(docs_df.collect())
    filtered, deduped, redacted, mixed, packed = (
        Counter(r.doc_id for r in rows) for rows in results
    )

    assert filtered == Counter([*range(23), 0, None])
    assert deduped == redacted == Counter([*range(21), None])
    assert [row.text[-19:] for row in results[2] if row.doc_id == 20] == [
        "password=[REDACTED]"
    ]
    assert Counter(row.source for row in results[3]) == {"a": 14, "b": 6, None: 3}
    assert packed.keys() == mixed.keys()
    assert Counter(row.doc_id for row in results[4] if row.start == 0) == mixed


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
