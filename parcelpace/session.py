"""Spark session configuration for the planning jobs."""

from pyspark.sql import SparkSession

# These only affect speed and memory. Results are the same in any session and any time zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def session_builder(app_name: str = "parcelpace") -> SparkSession.Builder:
    """Return a builder with the recommended settings; the caller may add to or override them."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_CONF)
