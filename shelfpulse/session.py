"""SparkSession setup for the CLI and tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Startup and query planning dominate runtime in local mode, so these reduce fixed overhead.
LOCAL_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, locally on ``local_cores`` or as configured by ``spark-submit``.

    Job results do not depend on these settings, so any other SparkSession also works.
    """
    builder = SparkSession.builder.appName("shelfpulse").config(map=SETTINGS)
    if local_cores is not None:
        builder = (
            builder.master(f"local[{local_cores}]")
            .config(map=LOCAL_SETTINGS)
            .config("spark.sql.shuffle.partitions", str(local_cores))
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
