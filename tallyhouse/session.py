"""SparkSession configuration for the CLI."""

from pyspark.sql import SparkSession

SETTINGS = {
    # Fail the job if a total overflows 64 bits, instead of silently wrapping around.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Lookups too large to broadcast rely on adaptive query execution to handle skewed join keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, so they run several times slower.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column operation slows down wide projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "tallyhouse") -> SparkSession.Builder:
    """Return a builder with the recommended settings; spark-submit sets master and resources."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
