"""Build a training sequence plan from raw documents in five stages.

Every stage takes ``(spark, docs, sf_dir)`` and processes all rows of ``docs``. All but the last preserve
the input columns, recomputing ``n_chars`` if the text may have changed. Texts are processed in full
regardless of length, and empty input produces empty output. Handling of null texts, null ids and
duplicate rows is defined by each stage's operator.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import jaccard_join, packing, pii, quality_rules, substring_dedup
from tillworks.llm.jobs import BYTE_END_ID, BYTE_TOKENIZER
from tillworks.llm.pii_examples import generate_seed_examples
from tillworks.llm.tokenizing import resolve_tokenizer_path
from tillworks.session import build_session
from tillworks.sources import folders
from tillworks.sources.stored import Table
from tillworks.workspace import resolve_output_folder


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules, including null and empty documents."""
    return _refresh_char_counts(quality_rules.clean_documents(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and deduplicate identical rows."""
    return jaccard_join.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document. All rows are kept, even if their text becomes empty."""
    return _refresh_char_counts(substring_dedup.deduplicate_substrings(docs))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and credentials with placeholders such as ``[EMAIL]``. All rows are kept."""
    return _refresh_char_counts(
        pii.redact(docs, pii.train(generate_seed_examples(spark)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a packing plan for 2,048-token sequences, with one row per document chunk."""
    return packing.plan_sequences(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), end_id=BYTE_END_ID
    )


STAGES = [
    ("quality_rules", clean_lines),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes to ``out_dir/<stage>``, which the next stage reads. A rerun with the same
    ``out_dir`` resumes after the last completed stage, unless the input files have changed.
    """
    output_root = resolve_output_folder(spark, out_dir)
    source_path = f"{sf_dir}/documents.parquet"
    docs = spark.read.parquet(source_path)
    corpus_id = folders.fingerprint(spark, [source_path])
    for stage_name, stage_fn in STAGES:
        stage_table = Table(spark, f"{output_root}/{stage_name}")
        if not stage_table.is_at(corpus_id):
            stage_table.reset(stage_fn(spark, docs, sf_dir), corpus_id)
        docs = spark.read.parquet(*stage_table.current_folders())
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("out_dir", help="folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data_dir, arguments.out_dir)
