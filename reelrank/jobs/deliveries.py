"""Incremental ingestion of rating and catalog batches.

The ``outcome`` column of a stored table records the last merge action for each row: 'inserted',
'updated' or 'kept'. Merges become visible only on completion and are safe to retry.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from reelrank.operators.catalog import merge_catalog, parse_catalog_lines
from reelrank.operators.flat_lines import parse_flat_ratings, validate_flat_lines
from reelrank.operators.ratings import PAIR_KEYS, RATING_COLUMNS, merge_ratings
from reelrank.sources.stored import MERGED_PER_TASK, StoredTable, VersionedFolder
from reelrank.workspace import materialize, temporary_scratch


def open_catalog(path: str, initial: DataFrame) -> StoredTable:
    """Open the catalog table, initializing it from ``initial`` if it does not exist."""
    initial_df = initial.withColumn("outcome", lit("kept"))
    table = StoredTable(initial.sparkSession, path, initial_df.schema)
    if table.version() < 0:
        table.replace(initial_df)
    return table


def open_ratings(path: str, initial: DataFrame) -> StoredTable:
    """Open the ratings table. If new, seed it with the latest ``initial`` row per user-item pair."""
    empty_df = initial.limit(0)
    table = StoredTable(
        initial.sparkSession, path, merge_ratings(initial, empty_df).schema, PAIR_KEYS
    )
    if table.version() < 0:
        n_tasks = MERGED_PER_TASK.tasks_for(table.spark, initial.count())
        table.replace(merge_ratings(initial, empty_df, n_tasks))
    return table


def deliver_ratings(table: StoredTable, flat_lines: DataFrame) -> DataFrame:
    """Upsert valid flat-file lines into the ratings table and return the updated table.

    Only user-item pairs in the incoming batch are merged and written.
    """
    with temporary_scratch(table.spark):
        incoming = materialize(parse_flat_ratings(flat_lines))
        n_incoming = incoming.count()
        existing = table.look_up(incoming, n_incoming)
        # Each incoming row matches at most one existing row.
        n_tasks = MERGED_PER_TASK.tasks_for(table.spark, 2 * n_incoming)
        table.add(merge_ratings(existing, incoming, n_tasks))
    return table.read()


def deliver_catalog(table: StoredTable, catalog_lines: DataFrame) -> DataFrame:
    """Upsert catalog file lines into the catalog table and return the updated table."""
    table.replace(merge_catalog(table.read(), parse_catalog_lines(catalog_lines)))
    return table.read()


class ValidatedLines(NamedTuple):
    valid: DataFrame
    rejected: DataFrame


def quarantine_lines(flat_lines: DataFrame, output_dir: str) -> ValidatedLines:
    """Validate flat rating lines and partition into ``verdict=valid`` and ``verdict=quarantine``.

    A single write produces both partitions, so every non-header line is in exactly one of them.
    """
    spark = flat_lines.sparkSession
    verdict = when(col("reason").isNull(), "valid").otherwise("quarantine")
    is_valid = col("verdict") == "valid"
    validated_df = (
        validate_flat_lines(flat_lines)
        .withColumn("verdict", verdict)
        .withColumn("line_text", when(~is_valid, col("line_text")))
    )
    writer = validated_df.write.partitionBy("verdict")
    path = VersionedFolder(spark, output_dir).publish(writer.parquet)
    published_df = spark.read.schema(validated_df.schema).parquet(path)
    return ValidatedLines(
        published_df.filter(is_valid).select(*RATING_COLUMNS),
        published_df.filter(~is_valid).select(
            "file_name", "line_no", "line_text", "reason"
        ),
    )
