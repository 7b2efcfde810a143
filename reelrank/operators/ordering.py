"""Ranking and row numbering that avoid shuffling a whole table or skewed group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from reelrank.workspace import materialize


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark also applies a row number limit (up to 1,000 by default) before the shuffle,
    so each task sends at most ``n`` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Assign consecutive 1-based row numbers in the given order.

    Rows are range-partitioned and sorted, and each partition is offset by the row count of those
    before it. Range bounds are sampled, so the sorted rows are materialized before counting.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (max((row[0] for row in partition_stats), default=0) + 1)
    n_preceding = 0
    for partition_id, min_row_id, n_rows in sorted(partition_stats):
        offsets[partition_id] = n_preceding + 1 - min_row_id
        n_preceding += n_rows
    row_number = expr(f"_serial + array({', '.join(map(str, offsets))})[_range]")
    return sorted_df.select(*df.columns, row_number.alias(output_col))
