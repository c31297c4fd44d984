"""Spark session setup for the CLI. Library functions work with any session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # With AQE, Spark broadcasts a join side only after measuring its size, and splits skewed
    # partitions even when that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Even a tiny broadcast allocates a full page (up to 64 MB by default), and a run has hundreds.
    "spark.buffer.pageSize": "4m",
    # Streaming state grows with the number of apps, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A model run has hundreds of stages, many of which share generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than planning the models.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``.

    The master, shuffle partition count and ``spark.checkpoint.dir`` are left to the cluster config.
    """
    builder = SparkSession.builder.appName("storegauge")
    return builder.config(map=SETTINGS | (settings or {})).getOrCreate()
