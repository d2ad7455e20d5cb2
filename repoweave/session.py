"""SparkSession configuration tuned for this library's jobs."""

from pyspark.sql import SparkSession

SETTINGS = {
    # Let adaptive query execution (AQE) split skewed join partitions. Edge rows compress to a few bytes, so
    # the default thresholds would allow tens of millions of rows in one task before splitting.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # For the same reason, split even small Parquet files across several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Use a shuffled hash join, which avoids sorting, when every partition on one side is below this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Keep streaming deduplication state (request IDs) on disk instead of on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Delete checkpoints from earlier iterations once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and checkpoint directory default to the ``spark-submit`` values."""
    builder = SparkSession.builder.appName("repoweave").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
