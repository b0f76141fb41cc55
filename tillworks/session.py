"""SparkSession setup for the CLI. Every job also accepts a caller-provided session."""

from __future__ import annotations

import sys
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every partition on one side is small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The default codegen cache is too small, so streams would recompile the same code for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Settings for local mode on Linux with local storage.
LOCAL_SETTINGS = {
    # Opening and listing local files is cheap, so split small files and list directories without a Spark job.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000",
    # Without its native libraries, Hadoop spawns a process for every file it creates.
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Djdk.lang.Process.launchMechanism=VFORK",
}

# Maps (session, config key) to the original value, followed by each active override.
_active_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}
_overrides_lock = threading.Lock()


def build_session(
    app_name: str = "tillworks",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` under ``spark-submit``, which supplies it."""
    local_settings = (
        LOCAL_SETTINGS
        if master and master.startswith("local") and sys.platform == "linux"
        else {}
    )
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def borrowed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``. If contexts overlap (e.g. across threads), the last to exit restores the config."""

    def set_conf(key: str, value: str | None) -> None:
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)

    applied_keys = []
    try:
        with _overrides_lock:
            for key, value in settings.items():
                previous_value = spark.conf.get(key, None)
                set_conf(key, value)
                _active_overrides.setdefault((spark, key), [previous_value]).append(
                    value
                )
                applied_keys.append(key)
        yield
    finally:
        with _overrides_lock:
            for key in applied_keys:
                values = _active_overrides[spark, key]
                del values[values.index(settings[key], 1)]
                if len(values) == 1:
                    del _active_overrides[spark, key]
                set_conf(key, values[-1])
