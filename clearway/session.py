"""Spark session setup for the CLI. Library functions work with any session."""

from pyspark.sql import SparkSession

SETTINGS = {
    # Joins between large tables rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column slows the planning of each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The JVM won't JIT-compile larger methods, such as codegen for two fused Spark ML pipelines.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "clearway", settings: dict | None = None
) -> SparkSession:
    """Get or create a session; master, memory and partition counts are left to the deployment."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()
