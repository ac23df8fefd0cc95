"""Build a Spark session with the recommended settings. The library also works with any other session."""

from pyspark.sql import SparkSession

STATE_STORES = "org.apache.spark.sql.execution.streaming.state"
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Every micro-batch and load reuses the same few hundred generated classes, so keep them cached.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Use RocksDB so that several days of payment state need not fit in executor heap memory.
    "spark.sql.streaming.stateStore.providerClass": f"{STATE_STORES}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` override the defaults; omit ``master`` to let ``spark-submit`` set it."""
    builder = SparkSession.builder.appName("tillbook").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
