"""Build a Spark session configured for this library. The operators also work in any other session."""

from __future__ import annotations

from pyspark.sql import SparkSession

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let adaptive query execution handle skew in unsalted joins, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column operation triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Listing a list index's partition directories on the driver is faster than launching a job for it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    STATE_STORE: ROCKSDB,
}


def build_session(
    name: str = "nearwise", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults, overridden by ``settings``."""
    return (
        SparkSession.builder.appName(name)
        .config(map=_SETTINGS | (settings or {}))
        .getOrCreate()
    )
