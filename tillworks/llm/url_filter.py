"""URL filtering using only Spark SQL and Spark ML.

A manually curated allow/block list takes precedence. Other URLs are classified by association rules:
token sets that FP-growth finds to be frequent among blocked URLs and that few allowed URLs contain.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import named
from tillworks.operators.joins import lookup_join, spread, union_all
from tillworks.sizes import target_task_count
from tillworks.workspace import stage

ALLOW, BLOCK = "allow", "block"

_RESULT_COLUMNS = ("host", "path", "rule", "verdict", "mined_rule", "confidence")
# FP-growth enumerates every subset of a recurring basket, so baskets longer than this are mined level-wise.
SHORT_BASKET_SIZE = 10


class ListRule(NamedTuple):
    """A verdict for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return _ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Return the distinct alphanumeric tokens of the host, path and query, prefixed as in ``host:shop``."""

    def extract_prefixed_tokens(prefix: str, group_index: int) -> Column:
        tokens = F.regexp_extract_all(
            _ascii_lower(_extract_url_part(url, group_index)),
            F.lit(r"[\p{L}\p{N}]+"),
            0,
        )
        return F.transform(tokens, lambda token: F.concat(F.lit(f"{prefix}:"), token))

    return F.array_distinct(
        F.concat(
            extract_prefixed_tokens("host", 1),
            extract_prefixed_tokens("path", 2),
            extract_prefixed_tokens("query", 3),
        )
    )


def match_list_rule(url: Column, list_rules: Sequence[ListRule]) -> Column:
    """Return ``verdict, host, path`` of the longest matching list rule, or null. Ties go to the first rule."""
    longest_first = sorted(list_rules, key=lambda rule: -len(rule.host + rule.path))
    rules = F.array(*[F.struct(*map(F.lit, rule)) for rule in longest_first])
    host = F.concat(F.lit("."), extract_host(url))
    path = extract_path(url)
    matches = F.filter(
        rules.cast("array<struct<verdict string, host string, path string>>"),
        lambda rule: host.endswith(F.concat(F.lit("."), rule["host"]))
        & path.startswith(rule["path"]),
    )
    return F.get(matches, 0)


def mine_rules(
    labelled: DataFrame,
    *,
    min_support: float = 0.002,
    min_count: int = 5,
    min_confidence: float = 0.95,
    short_basket: int = SHORT_BASKET_SIZE,
) -> DataFrame:
    """Mine blocking rules from ``url`` and ``blocked`` columns, returning ``tokens, key, support, confidence``.

    A rule may have any number of tokens. Its support, the number of blocked rows containing them all, is at
    least ``min_count`` and the fraction ``min_support`` of all blocked rows. Its confidence is the fraction of
    matching rows that are blocked. Supersets of other rules are dropped. ``key`` is the rule's rarest token.

    Rows with a null label are skipped, and duplicate rows are each counted. All tokens of a URL are used
    regardless of its length; ``short_basket`` affects only the search strategy, never the result. An input
    with no blocked rows, including an empty one, produces no rules.
    """
    rows = labelled.select(
        tokenize_url(F.col("url")).alias("present"), F.col("blocked").cast("boolean")
    )
    rows = stage(
        rows.filter(F.col("blocked").isNotNull()).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    support_threshold = max(min_count, min_support * rows.filter("blocked").count(), 1)
    is_frequent = F.col("support") >= support_threshold
    confidence = F.col("support") / F.col("rows")
    is_confident = confidence >= min_confidence
    tokens = _frequent_tokens(rows, is_frequent)
    items = tokens.filter(F.col("token") == F.col("item"))
    baskets = _build_baskets(rows, items.withColumn("suffices", is_confident))
    basket_counts = stage(
        baskets.groupBy("present").agg(
            F.count("*").alias("rows"), F.count_if("blocked").alias("support")
        )
    )

    is_short = F.size("present") <= short_basket
    itemsets = stage(
        _mine_frequent_itemsets(
            baskets.filter(F.col("blocked") & is_short), support_threshold
        )
    )
    long_baskets = basket_counts.filter(~is_short & (F.col("support") > 0)).select(
        "present"
    )
    candidates = [
        _counted(_with_index_key(itemsets, items), basket_counts),
        *_mine_levelwise(
            long_baskets, items, basket_counts, is_frequent & ~is_confident
        ),
    ]
    rules = stage(union_all(candidates).filter(is_frequent & is_confident).distinct())
    subset_matches = _match_rules(rules.select(F.col("tokens").alias("present")), rules)
    supersets = subset_matches.filter(F.size("tokens") < F.size("present")).select(
        F.col("present").alias("tokens")
    )
    minimal_rules = _expand_equivalent_tokens(
        stage(rules.join(supersets, "tokens", "left_anti")), tokens
    )
    return minimal_rules.select(
        "tokens", "key", "support", confidence.alias("confidence")
    )


def classify_urls(
    pages: DataFrame, mined_rules: DataFrame, list_rules: Sequence[ListRule] = ()
) -> DataFrame:
    """Add the ``host`` and ``path`` of each page's ``url`` and an allow or block ``verdict``.

    ``rule`` names the list rule that applies, if any. ``mined_rule`` and ``confidence`` describe the
    highest-confidence matching mined rule; ties go to the higher support, then to the tokens that sort
    last. If no list rule applies, the page is blocked when a mined rule matches and allowed otherwise.

    A null URL, or one without ``://``, has an empty host and path and is allowed. URLs are never
    truncated. Duplicate rows are preserved, and an empty input gives an empty result.
    Other columns pass through unless their name collides with a result column.
    """
    urls = (
        pages.select("url").distinct().withColumn("present", tokenize_url(F.col("url")))
    )
    best_matches = (
        _match_rules(urls, mined_rules)
        .groupBy("url")
        .agg(F.max(F.struct("confidence", "support", "tokens")).alias("mined"))
    )
    passthrough_columns = [
        named(name) for name in pages.columns if name.lower() not in _RESULT_COLUMNS
    ]
    rows = pages.select(
        F.spark_partition_id(), "url", F.struct(*passthrough_columns).alias("page")
    )
    rows = lookup_join(rows, best_matches, "url").withColumn(
        "listed", match_list_rule(F.col("url"), list_rules)
    )
    return rows.select(
        "page.*",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
        F.concat("listed.host", "listed.path").alias("rule"),
        F.coalesce(
            "listed.verdict", F.when(F.col("mined").isNull(), ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        F.array_join("mined.tokens", " ").alias("mined_rule"),
        "mined.confidence",
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)([^#]*)", group_index), F.lit("")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_rules(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose tokens are all ``present``, using the rule's rarest token as the join key."""
    probes = rows.withColumn("key", F.explode_outer("present"))
    return lookup_join(probes, rules, "key", "inner").filter(
        F.size(F.array_except("tokens", "present")) == 0
    )


def _frequent_tokens(rows: DataFrame, is_frequent: Column) -> DataFrame:
    """Count ``rows`` and ``support`` per frequent ``token``. Tokens with identical row sets share one ``item``."""
    # Identify each token's row set by a 128-bit fingerprint.
    fingerprint = F.struct(
        *[F.bit_xor(F.xxhash64(F.lit(seed), "row")) for seed in (0, 1)]
    ).alias("same_rows")
    tokens = rows.select(F.explode("present").alias("token"), "row", "blocked").groupBy(
        "token"
    )
    tokens = tokens.agg(
        F.count("*").alias("rows"), F.count_if("blocked").alias("support"), fingerprint
    )
    tokens = stage(tokens.filter(is_frequent))
    return stage(
        lookup_join(
            tokens,
            tokens.groupBy("same_rows").agg(F.min("token").alias("item")),
            "same_rows",
        )
    )


def _build_baskets(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Group the items ``present`` in each row into baskets. An item that is a rule by itself gets its own basket."""
    tokens = lookup_join(
        rows.select("row", "blocked", F.explode("present").alias("token")),
        items,
        "token",
        "inner",
    )
    baskets = tokens.groupBy(
        "row", "blocked", F.when(F.col("suffices"), F.col("token"))
    )
    return stage(
        baskets.agg(F.sort_array(F.collect_list("token")).alias("present")).select(
            "present", "blocked"
        )
    )


def _mine_frequent_itemsets(baskets: DataFrame, support_threshold: float) -> DataFrame:
    n_baskets = baskets.count()
    if not n_baskets:
        return baskets.select(F.col("present").alias("tokens"))
    min_support = min((support_threshold - 0.5) / n_baskets, 1.0)
    fp_growth = FPGrowth(
        itemsCol="present",
        minSupport=min_support,
        numPartitions=target_task_count(baskets),
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        F.sort_array("items").alias("tokens")
    )


def _with_index_key(itemsets: DataFrame, items: DataFrame) -> DataFrame:
    members = lookup_join(
        itemsets.select("tokens", F.explode("tokens").alias("token")), items, "token"
    )
    return stage(
        members.groupBy("tokens").agg(
            F.min(F.struct("rows", "token"))["token"].alias("key")
        )
    )


def _counted(itemsets: DataFrame, basket_counts: DataFrame) -> DataFrame:
    matches = _match_rules(basket_counts, itemsets).groupBy("tokens", "key")
    return matches.agg(F.sum("rows").alias("rows"), F.sum("support").alias("support"))


def _mine_levelwise(
    long_baskets: DataFrame,
    items: DataFrame,
    basket_counts: DataFrame,
    is_extendable: Column,
) -> Iterator[DataFrame]:
    """Yield candidate itemsets from ``long_baskets`` with their counts, Apriori-style: size two, three, and so on.

    In a minimal rule, every proper subset is frequent but below the confidence threshold, and every item excludes
    some allowed row that the other items match. Only such itemsets are extended, so no depth limit is needed.
    """
    if long_baskets.isEmpty():
        return
    allowed_count = F.col("rows") - F.col("support")
    singletons = items.select(
        F.array("token").alias("tokens"), F.col("token").alias("key"), "rows", "support"
    )
    frontier = stage(singletons.filter(is_extendable))
    while not frontier.isEmpty():
        extended = spread(_match_rules(long_baskets, frontier), "tokens").select(
            "tokens", F.explode("present").alias("token")
        )
        extended = extended.filter(F.col("token") > F.array_max("tokens")).select(
            F.array_append("tokens", F.col("token"))
        )
        subsets = F.explode(
            F.transform("tokens", lambda token: F.array_remove("tokens", token))
        ).alias("subset")
        parents = frontier.select(
            F.col("tokens").alias("subset"), allowed_count.alias("allowed")
        )
        parent_matches = lookup_join(
            stage(extended.toDF("tokens").distinct()).select("tokens", subsets),
            parents,
            "subset",
            "inner",
        )
        candidates = parent_matches.groupBy("tokens").agg(
            F.count("*").alias("subsets"), F.min("allowed").alias("fewest")
        )
        candidates = stage(candidates.filter(F.col("subsets") == F.size("tokens")))
        counts = _counted(_with_index_key(candidates, items), basket_counts)
        counts = stage(
            counts.join(candidates, "tokens")
            .filter(allowed_count < F.col("fewest"))
            .select(*counts.columns)
        )
        yield counts
        frontier = counts.filter(is_extendable)


def _expand_equivalent_tokens(rules: DataFrame, tokens: DataFrame) -> DataFrame:
    """Expand each item-level rule into one rule per combination of its items' equivalent tokens."""
    equivalents = tokens.select("item", "token")
    if equivalents.filter(F.col("item") != F.col("token")).isEmpty():
        return rules
    for index in range(rules.agg(F.max(F.size("tokens"))).first()[0] or 0):
        alternatives = lookup_join(
            rules.withColumn("item", F.get("tokens", index)), equivalents, "item"
        )
        substituted = alternatives.withColumns(
            {
                "tokens": F.transform("tokens", _substitute_equivalent_token),
                "key": _substitute_equivalent_token(F.col("key")),
            }
        )
        rules = stage(substituted.select(*rules.columns))
    return rules.withColumn("tokens", F.sort_array("tokens"))


def _substitute_equivalent_token(token: Column) -> Column:
    return F.when(token == F.col("item"), F.col("token")).otherwise(token)
