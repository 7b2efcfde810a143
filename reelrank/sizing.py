"""Size-based heuristics for broadcasting and task parallelism."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from reelrank.workspace import materialize

# Target number of files per task when repartitioning an input with many files.
_FILES_PER_TASK = 4
_MOST_LISTED_IDS = 2_000
_MOST_BROADCAST_IDS = 2_000_000


def never_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint, for joins where both sides grow with the data.

    Spark would otherwise estimate size from compressed files, which can be small despite holding
    millions of rows.
    """
    return df.hint("merge")


def broadcast_if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Materialize a narrow DataFrame and broadcast it only if it has at most ``max_rows`` rows."""
    df = materialize(df)
    return df.hint("broadcast") if df.count() <= max_rows else never_broadcast(df)


def collect_if_small(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``df`` as an Arrow table to broadcast, or return None if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def make_id_filter(batch: DataFrame, column: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a large table to the integer IDs in ``batch[column]``.

    Small ID sets become a pushed-down predicate, so the scan skips most of a table sorted by ID.
    Larger sets use a broadcast semi join. The table is shuffled only if there are too many IDs
    to broadcast.
    """
    ids = batch.select(column).dropna().distinct()
    n_ids = ids.count()
    if n_ids <= _MOST_LISTED_IDS:
        in_list = ", ".join(str(id_value) for (id_value,) in ids.collect()) or "NULL"
        return lambda df: df.filter(f"{column} IN ({in_list})")
    hinted_ids = (
        ids.hint("broadcast") if n_ids <= _MOST_BROADCAST_IDS else never_broadcast(ids)
    )
    return lambda df: df.join(hinted_ids, column, "left_semi")


def repartition_across_cores(df: DataFrame, key: Column | str) -> DataFrame:
    """Repartition by ``key`` across all cores before compute-heavy work on a small input."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, len(df.inputFiles()) // _FILES_PER_TASK), key)


def preaggregate_batches(
    df: DataFrame, keys: Sequence[str], **functions: str
) -> DataFrame:
    """Aggregate each Arrow batch by key, applying 'sum', 'min' or 'max' to each named column.

    This reduces key skew before a shuffle using constant memory. Spark's own partial aggregation
    would hold every key in a file split, which is nearly every row for high-cardinality keys.
    Summed columns must be 64 bits wide.
    """
    df = df.select(*keys, *functions)

    def aggregate_each_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from combine_batches([batch], keys, **functions).to_batches()

    return df.mapInArrow(aggregate_each_batch, df.schema)


def combine_batches(
    batches: Sequence[pa.RecordBatch], keys: Sequence[str], **functions: str
) -> pa.Table:
    """Aggregate ``batches`` to one row per key within a task, preserving column names."""
    grouped = pa.Table.from_batches(batches).group_by(keys, use_threads=False)
    output_columns = [*keys, *map("_".join, functions.items())]
    aggregated = grouped.aggregate(list(functions.items())).select(output_columns)
    return aggregated.rename_columns([*keys, *functions])


@dataclass(frozen=True)
class RowsPerTask:
    """Target minimum (``fewest``) and maximum (``most``) number of rows per task."""

    fewest: int
    most: int

    def tasks_for(self, spark: SparkSession, n_rows: int, n_jobs: int = 1) -> int:
        """Return the task count: one per core, adjusted to respect both row limits.

        The available cores are divided among ``n_jobs`` concurrent jobs.
        """
        cores = math.ceil(spark.sparkContext.defaultParallelism / n_jobs)
        return max(1, min(cores, n_rows // self.fewest), math.ceil(n_rows / self.most))
