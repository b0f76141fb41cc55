"""Corpus jobs. Each applies one operator to a full table in ``data_dir`` and returns a per-row report.

Reports contain counts and digests rather than text, so that runs are cheap to compare. Call the
operators directly to get the texts, spans and ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import (
    bpe,
    conversation_repair,
    exact_dedup,
    fingerprints,
    jaccard_join,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    spelling_variants,
    substring_dedup,
    url_filter,
)
from tillworks.llm.pii_examples import generate_seed_examples
from tillworks.llm.pii_patterns import KINDS
from tillworks.llm.token_store import TokenStore
from tillworks.llm.tokenizing import resolve_tokenizer_path
from tillworks.llm.url_filter import ALLOW, BLOCK, ListRule
from tillworks.operators.joins import spread
from tillworks.sizes import fits_one_task
from tillworks.workspace import resolve_output_folder

# Tokenizer files and their end-of-document token ids.
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 0
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1

URL_LIST = (
    ListRule(ALLOW, "com", "/"),
    ListRule(BLOCK, "example.com", "/en/"),
    ListRule(ALLOW, "www.example.com", "/en/"),
    ListRule(BLOCK, "net", "/es/"),
    ListRule(BLOCK, "net", "/fr/"),
)
QUALITY_THRESHOLD = 0.7


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``doc_id, text`` from the documents table, repartitioning it across cores if it fits in one task."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return spread(docs) if fits_one_task(docs) else docs


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each document line by line, and report the failed checks and whether the document is kept."""
    return quality_rules.assess_quality(_read_texts(spark, data_dir)).drop("text")


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Plan 2,048-token training sequences and return the placement of each document piece."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return packing.plan_sequences(
        _read_texts(spark, data_dir), tokenizer_path, end_id=BYTE_END_ID
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labels_path: str | None = None
) -> DataFrame:
    """Allow or block each page using ``URL_LIST``, falling back to rules mined from labelled URLs.

    ``labels_path`` is a Parquet table with ``url`` and ``blocked`` columns. If omitted, labels are derived
    from ``URL_LIST``, so the mined rules can only generalise that list to other hosts.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    default_labels = pages.withColumn(
        "blocked",
        url_filter.match_list_rule(F.col("url"), URL_LIST)["verdict"] == BLOCK,
    )
    labels = spark.read.parquet(labels_path) if labels_path else default_labels
    return url_filter.classify_urls(
        pages, url_filter.mine_rules(labels), URL_LIST
    ).drop("url")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, with counts and a digest of the fixed-pattern matches."""

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])
    detections = pii.find_pii(
        _read_texts(spark, data_dir), pii.train(generate_seed_examples(spark))
    )
    digest = F.sha2(serialize_spans(pattern_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_matches, KINDS),
        digest,
        serialize_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively group documents whose five-word shingles have a Jaccard similarity of at least 75%."""
    return jaccard_join.near_duplicate_groups(_read_texts(spark, data_dir))


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document. The fraction of matching samples estimates the similarity of two documents."""
    fingerprinted = fingerprints.fingerprint(_read_texts(spark, data_dir))
    return fingerprinted.withColumn(
        "fingerprint", fingerprints.fingerprint_to_hex("fingerprint")
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the tokenised corpus to ``out_dir``, then read it back to report each document's location and checksum."""
    store = TokenStore(spark, f"{resolve_output_folder(spark, out_dir)}/tokens")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return store.write(
        _read_texts(spark, data_dir), tokenizer_path, end_id=WORD_END_ID
    ).checksums()


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report digests of the token ids and the decoded text."""
    codec = bpe.Codec(spark, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    return codec.round_trip(_read_texts(spark, data_dir)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on 75% of the labels and score every document."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = _read_texts(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = quality_classifier.train(
        docs, labels.filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return quality_classifier.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words found in an earlier document, and report a digest of the remaining words."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    )
    deduplicated = substring_dedup.remove_repeated_substrings(
        _read_texts(spark, data_dir)
    )
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which document is retained from each group of texts that differ only in whitespace.

    The older half of the documents, by id, is indexed as history, and all documents are checked against it.
    """
    docs = _read_texts(spark, data_dir)
    (median_id,) = docs.agg(F.percentile_approx("doc_id", 0.5, 100)).first()
    history = docs.filter(F.col("doc_id") <= F.lit(median_id))
    index = exact_dedup.DigestIndex(
        spark, f"{resolve_output_folder(spark, None)}/digests"
    ).add(history)
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return exact_dedup.find_duplicates(docs, index, history).select(
        "doc_id", "keep_id", "group_size", "kept", digest
    )


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the role order in each conversation, and report the violations, the edits and a digest of the result."""
    turns = spark.read.parquet(f"{data_dir}/conversations.parquet")
    return conversation_repair.build_repair_report(
        conversation_repair.repair_conversations(turns)
    )


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count long words across all documents, and map each rare misspelling to its frequent canonical form."""
    words = spelling_variants.extract_words(_read_texts(spark, data_dir))
    return spelling_variants.group_variants(spelling_variants.build_vocabulary(words))
