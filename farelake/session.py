"""Spark session configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Applied to all of the library's writes, including in externally created sessions.
WRITE_SETTINGS = {
    # Split skewed partitions in shuffle joins, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Legacy INT96 timestamps have no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile methods above this size, and parsing wide rows generates them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

UTC_SETTINGS = {"spark.sql.session.timeZone": "UTC"}

SESSION_SETTINGS = {
    **WRITE_SETTINGS,
    **UTC_SETTINGS,
    "spark.ui.enabled": "false",
    # Cache generated code so jobs that run the same plans for each batch avoid recompiling them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "farelake",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's settings. `master` defaults to the launcher's value."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply SQL settings inside a `with` block and restore the previous values on exit.

    Settings are session-wide, so other threads using the session also see the overrides.
    """
    previous = {key: spark.conf.get(key, None) for key in settings}
    overrides = {
        key: value for key, value in settings.items() if previous[key] != value
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            if previous[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous[key])


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
