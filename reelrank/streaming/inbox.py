"""Stream Parquet deliveries from an inbox folder, and backfill stored tables through it."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64, zeroifnull
from pyspark.sql.types import StructType

from reelrank import filesystem
from reelrank.operators.ordering import number_rows
from reelrank.sizing import RowsPerTask
from reelrank.streaming.job import StreamJob
from reelrank.workspace import scratch_path

_DELIVERY = "delivery"
_ROWS_PER_STATE_PARTITION = RowsPerTask(fewest=10_000, most=100_000_000)


def read_inbox(spark: SparkSession, inbox: str, schema: StructType | str) -> DataFrame:
    """Stream the folders moved into ``inbox``. A folder is never split across batches."""
    filesystem.make_folder(spark, inbox)
    return spark.readStream.schema(schema).parquet(inbox, recursiveFileLookup=True)


def backfill(
    df: DataFrame,
    make_job: Callable[[DataFrame, str], StreamJob],
    n_deliveries: int = 3,
    together: str | None = None,
) -> DataFrame:
    """Replay ``df`` through a new streaming job in several deliveries and return its final table.

    ``make_job`` receives the stream and a folder. The job stops after each delivery and resumes
    from its checkpoint, as in a scheduled run. Rows are assigned to deliveries regardless of event
    time, but rows with the same value in the ``together`` column share a delivery.
    """
    spark = df.sparkSession
    folder = scratch_path(spark, "backfill")
    staging = f"{folder}/waiting"
    inbox = f"{folder}/inbox"
    _assign_deliveries(df, n_deliveries, together).write.partitionBy(_DELIVERY).parquet(
        staging
    )

    job = make_job(read_inbox(spark, inbox, df.schema), f"{folder}/job")
    state_partitions = _ROWS_PER_STATE_PARTITION.tasks_for(spark, df.count())
    for name in filesystem.list_names(spark, staging):
        if name.startswith(_DELIVERY):
            filesystem.move(
                spark, f"{staging}/{name}", f"{inbox}/{name.replace('=', '-')}"
            )
            job.catch_up(state_partitions)
    return job.table.read()


def _assign_deliveries(
    df: DataFrame, n_deliveries: int, together: str | None
) -> DataFrame:
    if together is None:
        keyed_df = df.withColumn("_turn", xxhash64(*df.columns))
    else:
        groups = number_rows(df.select(together).distinct(), [together], "_turn")
        keyed_df = df.join(groups, together, "left")
    delivery = pmod(zeroifnull("_turn"), lit(n_deliveries))
    return keyed_df.select(*df.columns, delivery.alias(_DELIVERY))
