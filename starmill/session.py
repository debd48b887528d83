"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Settings that only take effect at Spark startup.
STARTUP_SETTINGS = {
    # Jobs run unattended, so the Spark UI is disabled by default.
    "spark.ui.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A full run generates far more classes than the default cache size of 100, and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Each streaming query runs in its own session, which would recompile all generated code if isolation were enabled.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Defaults applied only when the cluster has not already configured them.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # There are few categories, so a task can keep a file open for each instead of sorting its rows by category.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The given `settings` take precedence over all others."""
    spark = (
        SparkSession.builder.appName("starmill")
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for name, value in (SQL_DEFAULTS | _get_local_mode_defaults(spark)).items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def _get_local_mode_defaults(spark: SparkSession) -> dict[str, str]:
    if not spark.sparkContext.master.startswith("local"):
        return {}
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        # At the default 4 MB, small files from rare categories would occupy most tasks, skewing the rows onto a few.
        "spark.sql.files.openCostInBytes": "128k",
        # Listing a local directory on the driver is much faster than launching a task for it.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    }
