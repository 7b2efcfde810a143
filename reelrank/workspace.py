"""Intermediate results stored in the cluster's checkpoint folder to survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank import filesystem

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``.

    Only a single-machine session may go without the setting; it gets a temporary folder, which
    goes when the process ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or _get_process_temp_folder())
    return sc.getCheckpointDir()


def _get_process_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="reelrank-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path under the shared folder."""
    return f"{_temporary_folder.get() or shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:16]}"


class ScratchFolder:
    """A new folder for intermediate results that are deleted together."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._own_folder = scratch_path(spark, "temporary")

    @contextmanager
    def in_use(self) -> Iterator[None]:
        """Allocate scratch paths under this folder while the context is active."""
        token = _temporary_folder.set(self._own_folder)
        try:
            yield
        finally:
            _temporary_folder.reset(token)

    def release(self) -> None:
        fs, path = filesystem.resolve_path(self._spark, self._own_folder)
        fs.delete(path, True)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Allocate scratch paths under a new folder that is deleted when the context exits."""
    scratch = ScratchFolder(spark)
    try:
        with scratch.in_use():
            yield
    finally:
        scratch.release()


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate results."""
    path = scratch_path(spark, "table")
    with temporary_scratch(spark):
        return _store(compute(), path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once by writing it to the shared folder as Parquet and reading it back.

    Besides truncating the lineage, this makes the result a good lookup side for a join. Spark knows
    the actual size of a written table, so it broadcasts a small one without shuffling the other
    side. For a large one, both join inputs come directly from a shuffle, which is the plan shape
    that adaptive query execution needs to split a skewed key across tasks.
    """
    return _store(df, scratch_path(df.sparkSession, "table"))


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Like :func:`materialize`, but preserves the partitioning."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def summary_frame(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Build a small DataFrame from precomputed values without running a Spark job."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
