"""End-to-end pipeline tests on a corpus with one case per stage. The email address is synthetic."""

from __future__ import annotations

from unittest import mock

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.llm.test_packing import assert_valid_plan
from tests.support import assert_rows_equal
from tillworks.llm import jobs
from tillworks.plans import get_module_jobs


def test_pipeline_chains_stages_and_resumes_after_failure(
    spark, byte_tokenizer, tmp_path
):
    a, b, c, passage = (generate_text(seed, 70) for seed in range(4))
    rows = [
        (0, "Buy$$$ now### " * 30 + "\n" + b),
        (1, f"Home | News | Shop\n{a}"),
        (2, a + " Bye."),
        (3, f"{b}\n{passage}"),
        (4, f"{passage}\n{c} Mail jo@post.example now."),
        (5, None),
    ]
    docs = documents(spark, rows).withColumns(
        {"source": F.lit("web"), "n_chars": F.length("text").cast("long")}
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    stages_with_failure = [
        *corpus_pipeline.STAGES[:3],
        ("pii", mock.Mock(side_effect=OSError)),
    ]
    with mock.patch.object(
        corpus_pipeline, "STAGES", stages_with_failure
    ), pytest.raises(OSError):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path))
    with mock.patch.object(
        corpus_pipeline.jaccard_join, "drop_near_duplicates", side_effect=AssertionError
    ):
        plan = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path)).collect()

    expected = [(1, a), rows[3], (4, f"{c} Mail [EMAIL] now.")]
    redacted_df = spark.read.parquet(f"{tmp_path}/pii").select(docs.columns)
    assert_rows_equal(
        redacted_df, [(doc_id, text, "web", len(text)) for doc_id, text in expected]
    )
    assert_valid_plan(plan, expected, byte_tokenizer)


def test_rerun_reprocesses_input_after_append(spark, tmp_path):
    with mock.patch.object(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1]):
        for doc_ids in (range(3), range(3, 7)):
            docs = documents(spark, [(n, generate_text(n, 70)) for n in doc_ids])
            docs.write.mode("append").parquet(f"{tmp_path}/documents.parquet")
            assert (
                corpus_pipeline.run(spark, str(tmp_path), str(tmp_path)).count()
                == doc_ids.stop
            )


@pytest.mark.parametrize(
    ("stage", "doc_ids"),
    [
        (corpus_pipeline.clean_lines, [6, 6, 6, None, -7, 2**62]),
        (
            corpus_pipeline.drop_near_duplicates,
            [1, 2, 3, 4, 5, 6, 6, None, None, -7, 2**62, 8],
        ),
        (corpus_pipeline.remove_repeated_passages, [row[0] for row in EDGE_CASE_ROWS]),
        (corpus_pipeline.mask_personal_data, [row[0] for row in EDGE_CASE_ROWS]),
    ],
)
def test_stage_preserves_columns_on_edge_cases(spark, stage, doc_ids):
    docs = with_colliding_columns(documents(spark, EDGE_CASE_ROWS)).withColumn(
        "lang", F.lit(None).cast("string")
    )
    result_df = stage(spark, docs, "")
    assert result_df.dtypes == docs.dtypes
    assert_rows_equal(
        result_df.drop("text"),
        [(doc_id, *docs.columns[2:-1], None) for doc_id in doc_ids],
    )


def test_empty_corpus(spark, byte_tokenizer, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


NON_DOCUMENT_JOBS = ("url_verdicts", "conversation_repairs", "spelling_groups")


@pytest.mark.parametrize(
    "job",
    [
        job
        for name, job in get_module_jobs(jobs).items()
        if name not in NON_DOCUMENT_JOBS
    ],
)
def test_job_handles_corpus_of_null_and_blank_texts(
    spark, byte_tokenizer, tmp_path, job
):
    documents(spark, [(1, None), (2, ""), (3, " \n")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.range(1, 4).selectExpr(
        "id AS doc_id", "int(id > 1) AS quality"
    ).write.parquet(f"{tmp_path}/labels.parquet")
    rows = job(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in rows) == [1, 2, 3] and not any(
        None in tuple(row) for row in rows
    )
