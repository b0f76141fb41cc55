"""Document fingerprints using consistent weighted sampling (Ioffe, 2010), in pure Spark SQL.

A text is treated as a bag of terms (word bigrams by default) weighted by term frequency. For each
sample, a term with weight S draws r, c ~ Gamma(2, 1) and b ~ Uniform(0, 1), seeded by the term,
and computes

    t = floor(ln S / r + b)        ln a = ln c - r (t - b + 1)

The sample is the (term, t) that minimises a. The probability that two texts share a sample equals
their generalised Jaccard similarity: the sum of the minimum weights over the sum of the maximum weights.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm.batches import named

NUM_SAMPLES = 64
MAX_WORD_BYTES = 64

# Logarithms would dominate the runtime, so gamma draws come from a lookup table of evenly spread entries.
_TABLE_BITS = 14
_TABLE_SIZE = 1 << _TABLE_BITS


def fingerprint(
    docs: DataFrame, *, samples: int = NUM_SAMPLES, width: int = 2, seed: int = 0
) -> DataFrame:
    """Replace the ``text`` column with ``fingerprint``, an array of ``samples`` integers.

    A term is ``width`` consecutive words; a shorter text is a single term. This includes null, empty
    and whitespace-only texts, which all share one fingerprint that no other text has. Runs of more than
    ``MAX_WORD_BYTES`` without whitespace (e.g. Chinese) are split into character trigrams, used as words.

    Texts are never truncated, duplicate rows are preserved, and empty input returns an empty result.
    Other columns of any type pass through, except an existing ``fingerprint`` column. They are copied
    to every exploded term, so keep them small.
    """
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in ("text", "fingerprint")
    ]
    keys = [f"key_{i}" for i in range(len(passthrough_cols) + 1)]
    rows = docs.select(
        *map(named, passthrough_cols),
        F.coalesce(F.col("text").cast("string"), F.lit("")),
    )
    rows = rows.toDF(*keys[:-1], "text")
    # Spark can't group by VARIANT columns, so hash their JSON into the row key instead.
    variant_cols = [key for key, dtype in rows.dtypes if "variant" in dtype]
    # Salt the key with the partition id so that a heavily duplicated row doesn't skew a single task.
    row_key = F.xxhash64(
        "text",
        F.spark_partition_id(),
        *[F.to_json(F.struct(key)) for key in variant_cols],
    )
    rows = rows.select(
        *keys[:-1], row_key, F.array_remove(F.split("text", r"[ \t-\r]+"), "")
    ).toDF(*keys, "runs")
    rows = rows.select(*keys, _word_hashes().alias("words"))
    bags = rows.select(*keys, _sorted_terms(width).alias("terms"))

    # Sorting makes equal terms adjacent, so they can be counted within the row without a shuffle.
    terms = F.col("terms")
    positions = F.sequence(F.lit(0), F.size(terms) - 1)
    run_starts = F.filter(
        positions, lambda i: ~F.get(terms, i).eqNullSafe(F.get(terms, i - 1))
    )
    runs = bags.withColumn("firsts", run_starts).select(
        "*", F.posexplode_outer("firsts").alias("run", "at")
    )
    weight = F.coalesce(F.get("firsts", F.col("run") + 1), F.size(terms)) - F.col("at")
    weighted_terms = runs.select(
        *keys,
        "run",
        F.get(terms, "at").alias("term"),
        F.when(weight == 1, 0.0).otherwise(F.log(weight)).alias("log_weight"),
        _gamma_table(docs.sparkSession).alias("gammas"),
    )

    # ln a depends only on (term, t), so the minimum value identifies the sampled pair.
    min_log_a = [F.min(_log_a(seed * samples + i)) for i in range(samples)]
    sampled = weighted_terms.groupBy(
        *[key for key in keys if key not in variant_cols]
    ).agg(
        F.array(*map(F.hash, min_log_a)).alias("samples"),
        F.count_if(F.col("run") == 0).alias("copies"),
        *[F.any_value(key).alias(key) for key in variant_cols],
    )
    # Restore the duplicate rows that the aggregation collapsed within each partition.
    expanded = sampled.withColumn(
        "copy", F.explode_outer(F.sequence(F.lit(1), "copies"))
    )
    return expanded.select(*keys[:-1], "samples").toDF(*passthrough_cols, "fingerprint")


def similarity(left: Column | str, right: Column | str) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching samples in two fingerprints."""
    matches = F.zip_with(left, right, lambda a, b: a == b)
    return F.size(F.filter(matches, lambda is_match: is_match)) / F.size(left)


def fingerprint_to_hex(samples: Column | str) -> Column:
    """Encode a fingerprint as a hex string with eight digits per sample."""
    return F.lower(
        F.array_join(
            F.transform(
                samples, lambda sample: F.right(F.hex(sample + 2**32), F.lit(8))
            ),
            "",
        )
    )


def _word_hashes() -> Column:
    def exceeds_word_limit(run: Column) -> Column:
        return F.octet_length(run) > MAX_WORD_BYTES

    def split_run(run: Column) -> Column:
        return F.when(
            exceeds_word_limit(run), F.regexp_extract_all(run, F.lit("(?s)(?=(...))."))
        ).otherwise(F.array(run))

    words = F.when(
        F.exists("runs", exceeds_word_limit), F.flatten(F.transform("runs", split_run))
    ).otherwise(F.col("runs"))
    return F.transform(words, lambda word: F.xxhash64(word))


def _sorted_terms(width: int) -> Column:
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))
    return F.sort_array(
        F.transform(
            starts,
            lambda start: F.xxhash64(
                *[F.get("words", start + i) for i in range(width)]
            ),
        )
    )


def _gamma_table(spark: SparkSession) -> Column:
    """Build a lookup table of Gamma(2, 1) values followed by their logs, using -ln(u v) on a unit-square lattice."""
    position = F.col("id") % _TABLE_SIZE + 0.5
    gamma = -F.log(position / _TABLE_SIZE * (position * (math.sqrt(5) - 1) / 2 % 1))
    entries = spark.range(0, 2 * _TABLE_SIZE, numPartitions=1).select(
        F.struct(
            "id",
            F.when(F.col("id") < _TABLE_SIZE, gamma)
            .otherwise(F.log(gamma))
            .alias("value"),
        ).alias("entry")
    )
    return entries.agg(F.sort_array(F.collect_list("entry"))["value"]).scalar()


def _log_a(sample_seed: int) -> Column:
    """Compute a term's ``ln a`` for one sample. A single hash supplies the bits for all three draws."""
    bits = f"xxhash64({sample_seed}, term)"
    r = f"gammas[int({bits} & {_TABLE_SIZE - 1})]"
    log_c = f"gammas[int({bits} >> {_TABLE_BITS} & {_TABLE_SIZE - 1} | {_TABLE_SIZE})]"
    b = f"(({bits} >>> 32) * {2.0**-32}D)"
    return F.expr(
        f"{log_c} - {r} * (if(log_weight = 0, 0, floor(log_weight / {r} + {b})) - {b} + 1)"
    )
