"""SparkSession setup for the CLI. Library functions work with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs and micro-batches reuse more than the default 100 codegen cache entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site takes several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "spokehouse", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from ``config`` or ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_SPARK_CONFIG, **(config or {})}).getOrCreate()
