"""Test URL rule mining against a brute-force count of small token combinations. All URLs are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from tests.llm.corpus import ascii_lower, with_colliding_columns
from tests.support import assert_rows_equal, read_records
from tillworks.llm import jobs, url_filter

ALL_RULE_SIZES = range(1, 20)


def _tokenize_url(url):
    match = re.search("://([^/?#]*)([^?#]*)([^#]*)", ascii_lower(url))
    components = zip(("host", "path", "query"), match.groups() if match else ())
    return sorted(
        {
            f"{name}:{token}"
            for name, part in components
            for token in re.findall(r"[^\W_]+", part)
        }
    )


def _brute_force_rules(labelled_urls, sizes=(1, 2, 3)):
    blocked_counts, totals = Counter(), Counter()
    for url, label in labelled_urls:
        subsets = [
            subset
            for size in sizes
            for subset in combinations(_tokenize_url(url), size)
        ]
        totals.update(subsets if label is not None else ())
        blocked_counts.update(subsets if label else ())
    rules = {
        tokens: (n, n / totals[tokens])
        for tokens, n in blocked_counts.items()
        if n >= 5 and n / totals[tokens] >= 0.95
    }
    redundant = {
        rule
        for rule in rules
        for size in range(len(rule))
        if rules.keys() & combinations(rule, size)
    }
    return {rule: metrics for rule, metrics in rules.items() if rule not in redundant}


def _generate_labelled_urls():
    rng = random.Random(0)
    for i in range(400):
        site = rng.choice(["free-bets", "free-maps", "sure-bets", "casino", "news"])
        tld = rng.choice(["com", "org"])
        section = rng.choice(["shop", "help", "pills"])
        is_spam = site in ("free-bets", "casino") or (site, tld, section) == (
            "news",
            "com",
            "pills",
        )
        yield f"https://{site}.example.{tld}/{section}/{i}", is_spam != (i % 150 == 0)
    # Repeating this long URL produces 2 ** 24 frequent itemsets.
    long_url = "http://long.test/" + "/".join(f"part{n}" for n in range(22))
    yield from [(long_url, label) for label in [True] * 6 + [False]]
    yield from [
        (None, True),
        ("no scheme", False),
        ("https://casino.example.com/", None),
    ]


def test_mined_rules_match_brute_force_and_classify_unlisted_urls(strained):
    labelled_urls = list(_generate_labelled_urls())
    expected = _brute_force_rules(labelled_urls)
    assert {len(tokens) for tokens in expected} == {1, 2, 3}
    rules_df = url_filter.mine_rules(
        strained.createDataFrame(labelled_urls, "url string, blocked boolean")
    )
    assert_rows_equal(
        rules_df.drop("key"),
        [(list(tokens), *metrics) for tokens, metrics in expected.items()],
    )

    cases = [
        (None, "", "", None, "allow"),
        ("casino.org/en/", "", "", None, "allow"),
        ("http://Bets.FREE.Örg?x=/en/", "bets.free.Örg", "", None, "block"),
        ("http://casino.com", "casino.com", "", None, "block"),
        ("http://casino.com/a#b", "casino.com", "/a", "com/", "allow"),
        (
            "a://m.example.com/en/1?u=b://c/",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "a://x.www.example.com/en/",
            "x.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("a://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        (
            "a://net/fr/\n" + "x" * 50_000,
            "net",
            "/fr/\n" + "x" * 50_000,
            "net/fr/",
            "block",
        ),
        *[("a://planet/es/", "planet", "/es/", None, "allow")] * 2,
    ]
    pages_df = with_colliding_columns(
        strained.createDataFrame([case[:1] for case in cases], "url string")
    )
    assert_rows_equal(
        url_filter.classify_urls(pages_df, rules_df, jobs.URL_LIST).select(
            "url", "host", "path", "rule", "verdict"
        ),
        cases,
    )


def test_always_blocked_long_url_yields_one_rule_per_token(spark):
    url = "http://spam.test/" + "/".join(map(str, range(3000)))
    labelled_df = spark.createDataFrame(
        [(url, True)] * 5, "url string, blocked boolean"
    )
    assert url_filter.mine_rules(labelled_df).count() == 3002


@pytest.mark.parametrize("short_basket", [3, url_filter.SHORT_BASKET_SIZE])
def test_mines_rules_of_any_length(spark, short_basket):
    labelled_urls = []
    for parts in (
        subset
        for size in range(7)
        for subset in combinations(["a", "b", "c", "d/twin", "e", "f"], size)
    ):
        is_spam = {"a", "b", "c", "d/twin"} <= set(parts) or {
            "b",
            "c",
            "d/twin",
            "e",
            "f",
        } <= set(parts)
        labelled_urls += [("x://host/" + "/".join(parts), is_spam)] * 3
    expected = _brute_force_rules(labelled_urls, ALL_RULE_SIZES)
    assert sorted(map(len, expected)) == [4, 4, 5, 5]
    labelled_df = spark.createDataFrame(labelled_urls, "url string, blocked boolean")
    rules_df = url_filter.mine_rules(labelled_df, short_basket=short_basket)
    assert_rows_equal(
        rules_df.drop("key"),
        [(list(tokens), *metrics) for tokens, metrics in expected.items()],
    )


def test_long_url_with_mixed_labels_yields_only_the_minimal_rule(spark):
    url = "http://spam.test/" + "/".join(map(str, range(3000)))
    labelled_urls = [(f"{url}/x/y", True)] * 5 + [
        (url, False),
        (f"{url}/x", False),
        (f"{url}/y", False),
    ]
    rules_df = url_filter.mine_rules(
        spark.createDataFrame(labelled_urls, "url string, blocked boolean")
    )
    assert_rows_equal(rules_df.drop("key"), [(["path:x", "path:y"], 5, 1.0)])


def test_job_mines_rules_from_provided_labels(spark, tmp_path):
    pages_df = spark.sql(
        "VALUES (1, 'a://casino.org/en/'), (2, 'a://school.org/en/') AS pages(page_id, url)"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    pages_df.selectExpr(
        "url", "page_id = 1 AS blocked", "explode(sequence(1, 5))"
    ).write.parquet(f"{tmp_path}/labels")
    verdicts_df = jobs.url_verdicts(spark, str(tmp_path), f"{tmp_path}/labels")
    assert_rows_equal(
        verdicts_df.select("page_id", "verdict"), [(1, "block"), (2, "allow")]
    )


def test_job_generalizes_url_list_to_unlisted_pages(spark, larger_dir):
    urls = {row["page_id"]: row["url"] for row in read_records(larger_dir, "pages")}
    verdicts = jobs.url_verdicts(spark, larger_dir).collect()
    rules = _brute_force_rules(
        [(urls[row.page_id], row.verdict == "block") for row in verdicts if row.rule],
        ALL_RULE_SIZES,
    )
    assert rules and sorted(row.page_id for row in verdicts) == sorted(urls)
    for row in (row for row in verdicts if not row.rule):
        assert (row.verdict == "block") == any(
            set(rule) <= set(_tokenize_url(urls[row.page_id])) for rule in rules
        )


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], "url string, blocked boolean")
    assert (
        url_filter.classify_urls(empty_df, url_filter.mine_rules(empty_df)).collect()
        == []
    )
