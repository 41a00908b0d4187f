"""A Spark session configured for the library's jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: UTC session time (timestamps are instants),
# adaptive execution with skew-join splitting and partition coalescing.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(master: str | None = None, app_name: str = "ledgerloom", **extra: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_SETTINGS, **extra}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
