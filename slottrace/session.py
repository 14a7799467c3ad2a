"""SparkSession setup and tuning for this workload. None of the settings affect query results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Snapshots are highly redundant: 1 MB of Parquet holds half a million sightings, and one shuffled
# row can represent a week of them. Spark's default minimum partition sizes would leave cores idle.
# There are many small run folders, and listing them with one task each is slower than reading them.
PARALLELISM_SETTINGS = {
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "128",
}

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "slottrace",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    apply_parallelism_defaults(spark)
    return spark


def apply_parallelism_defaults(spark: SparkSession) -> None:
    """Apply ``PARALLELISM_SETTINGS`` without overriding values already set on the session."""
    for key, value in PARALLELISM_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
