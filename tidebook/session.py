"""SparkSession setup for the CLI. Library functions use the caller's session unchanged."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of each expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and training iterations reuse more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds JARs to its session, and a per-session class loader would query the driver for every class.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Master and resources are configured through ``spark-submit``."""
    builder = SparkSession.builder.appName("tidebook")
    return builder.config(map={**_DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
