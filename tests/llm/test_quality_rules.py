"""Tests for line-level cleaning: metrics against a Python reference, and each rule on a handwritten case."""

from __future__ import annotations

from collections import Counter

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.support import assert_rows_equal, read_records
from tillworks.llm import jobs, quality_rules

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
GOOD_TEXT = generate_text(9, 120)


def _expected_base_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_metrics_match_reference_on_edge_cases(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a " * 9),
        (21, "a " * 8),
        (22, "x<y\n\n \nx<y\nx<y\r\n\n \n"),
    ]
    rows.append((23, f"{GOOD_TEXT}\n{GOOD_TEXT[:200]}"))
    report = quality_rules.assess_quality(
        with_colliding_columns(documents(spark, rows))
    )
    assert_rows_equal(
        report.select(BASE_COLUMNS), [_expected_base_metrics(*row) for row in rows]
    )
    assert report.filter("kept AND base_failed").isEmpty()


def test_job_matches_reference_metrics_and_labels(spark, sample_dir):
    report = jobs.line_quality(spark, sample_dir).collect()
    expected = [
        _expected_base_metrics(row["doc_id"], row["text"])
        for row in read_records(sample_dir, "documents")
    ]
    assert_rows_equal(
        [[row[name] for name in BASE_COLUMNS] for row in report], expected
    )
    labels = {
        row["doc_id"]: row["quality"] for row in read_records(sample_dir, "labels")
    }
    assert all(
        row.kept == labels.get(row.doc_id, row.kept)
        for row in report
        if not row.base_failed
    )


def test_each_rule_removes_only_matching_lines(spark):
    failing = {
        "a heading without an end": (1, 0, 0),
        "Buy$$$ now### cheap%%%.": (1, 0, 0),
        "WIN!! BIG!! NOW!!": (1, 0, 0),
        "News | Sport | Weather | More.": (0, 1, 0),
        "Read more...": (0, 1, 0),
        "All rights reserved.": (0, 0, 1),
        "shoes shoes shoes shoes shoes.": (0, 0, 1),
    }
    policy_mention = (
        generate_text(8, 30).replace("\n", " ") + " See the privacy policy."
    )
    passing = [
        "It costs $5!",
        "Yes.",
        "",
        "He left. Write to a@b.example",
        policy_mention,
    ]
    rows = [
        (doc_id, f"{line}\n{GOOD_TEXT}")
        for doc_id, line in enumerate([*failing, *passing])
    ]
    report = quality_rules.assess_quality(documents(spark, rows))
    expected = [
        (doc_id, GOOD_TEXT, True, *counts)
        for doc_id, counts in enumerate(failing.values())
    ]
    expected += [(*row, True, 0, 0, 0) for row in rows[len(failing) :]]
    count_cols = ["n_punctuation_lines", "n_navigation_lines", "n_boilerplate_lines"]
    assert_rows_equal(report.select("doc_id", "text", "kept", *count_cols), expected)


def test_drops_documents_exceeding_removal_threshold(spark):
    seventy_char_line = " ".join(f"{n:02d}" for n in range(33)) + " end."
    rows = [
        (1, f"{seventy_char_line}\n{'x' * 30}"),
        (2, f"{seventy_char_line}\n{'x' * 31}"),
        (3, f"{seventy_char_line}\n© {'x' * 29}"),
        (4, None),
    ]
    notices = "".join(
        f"Copyright {1960 + n} by firm{n}, all rights reserved.\n" for n in range(60)
    )
    rows += [
        (5, f"{seventy_char_line}\n© {'x' * 30}"),
        (6, f"{notices}Only these six words are left."),
    ]
    rows += [(7, " ".join(f"word{n}" for n in range(19)) + ".\nHome")]
    docs = with_colliding_columns(documents(spark, rows))
    cleaned_df = quality_rules.clean_documents(docs)
    assert cleaned_df.columns == docs.columns
    assert_rows_equal(
        cleaned_df.select("doc_id", "text", "KEPT"),
        [(1, seventy_char_line, "KEPT"), (3, seventy_char_line, "KEPT")],
    )


def test_empty_input(spark):
    assert quality_rules.assess_quality(documents(spark, [])).collect() == []
