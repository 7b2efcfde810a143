"""SparkSession configuration tuned for these jobs. They also run with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Joins rely on AQE to split skewed partitions, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Ratings compress so well that even a file of a few megabytes benefits from several tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Streams accept arbitrarily late data, so their state is unbounded and must stay off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Prevent rating checkpoints from accumulating in streams that retrain repeatedly.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streams and iterative jobs repeat more distinct stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of a column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] = {}
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("reelrank").config(
        map={**SETTINGS, **settings}
    )
    return (builder.master(master) if master else builder).getOrCreate()
