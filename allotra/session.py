"""Recommended SparkSession configuration. The library also works with any other session."""

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Lookup tables are checkpointed; let Spark clean up those that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run exceeds the default codegen cache of 100 classes, and reuses the classes in each wave.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Streaming state covers every event ID and party, which is too large to keep on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def session_builder(app_name: str = "allotra") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=_SETTINGS)
