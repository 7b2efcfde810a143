"""Queries that load, validate and merge raw files."""

from pyspark.sql import DataFrame, SparkSession

from reelrank.jobs.deliveries import (
    deliver_catalog,
    deliver_ratings,
    open_catalog,
    open_ratings,
    quarantine_lines,
)
from reelrank.jobs.start_up import CATALOG, RAW, SAMPLE, start_up
from reelrank.operators.blocks import audit_blocks, with_chunks
from reelrank.operators.catalog import catalog_options
from reelrank.operators.flat_lines import count_date_strings
from reelrank.plans.inputs import complete_ratings, labelled_movies
from reelrank.sources.catalog_files import read_catalog
from reelrank.sources.line_archive import restore_files
from reelrank.sources.rating_files import CSV_HEADER, ingest_blocks, read_ratings
from reelrank.sources.tables import read_table
from reelrank.workspace import scratch_path, summary_frame

# Maps each data subdirectory to its (archive table, line content column, file header).
_ARCHIVES = {
    RAW: ("rating_block_lines", "line_text", None),
    SAMPLE: ("rating_csv_lines", "line_text", CSV_HEADER),
    CATALOG: ("catalog_lines", "line_bytes", None),
}


def restore_data_folder(spark: SparkSession, sf_dir: str, part: str) -> str:
    """Return a new data directory with subdirectory ``part`` restored from its archive table."""
    table, content_col, header = _ARCHIVES[part]
    data_dir = scratch_path(spark, "data")
    restore_files(
        read_table(spark, sf_dir, table), f"{data_dir}/{part}", content_col, header
    )
    return data_dir


def ingest_rating_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert recent ratings from the block files to flat CSV and read them back."""
    data_dir = restore_data_folder(spark, sf_dir, RAW)
    return ingest_blocks(spark, f"{data_dir}/{RAW}", scratch_path(spark, "flat"))


def load_flat_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the valid rows from the flat rating files."""
    return read_ratings(spark, f"{restore_data_folder(spark, sf_dir, SAMPLE)}/{SAMPLE}")


def load_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the catalog files into typed, labelled movie records."""
    return read_catalog(
        spark, f"{restore_data_folder(spark, sf_dir, CATALOG)}/{CATALOG}"
    )


def start_up_options(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the startup job on raw files and return the ordered rating form options."""
    data_dir = restore_data_folder(spark, sf_dir, RAW)
    startup_result = start_up(spark, data_dir, catalog=labelled_movies(spark, sf_dir))
    return catalog_options(startup_result.options)


def demo_start_up_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the startup job in demo mode and return counts of ratings, rated items and options."""
    data_dir = restore_data_folder(spark, sf_dir, SAMPLE)
    startup_result = start_up(
        spark, data_dir, demo=True, catalog=labelled_movies(spark, sf_dir)
    )
    schema = "n_ratings BIGINT, n_items BIGINT, n_options BIGINT"
    return summary_frame(spark, [startup_result.counts], schema)


def audit_rating_block_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the lines in each block file by how ingestion would classify them."""
    return audit_blocks(with_chunks(read_table(spark, sf_dir, "rating_block_lines")))


def parse_rating_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each distinct date string in the flat files with its parsed date and line count."""
    return count_date_strings(read_table(spark, sf_dir, "rating_csv_lines"))


def quarantine_flat_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine invalid flat file lines with their source location and rejection reason."""
    lines = read_table(spark, sf_dir, "rating_csv_lines")
    return quarantine_lines(lines, scratch_path(spark, "checked")).rejected


def upsert_rating_delivery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the flat files into the stored ratings, keeping the latest per user and item."""
    target = open_ratings(
        scratch_path(spark, "ratings"), complete_ratings(spark, sf_dir)
    )
    return deliver_ratings(target, read_table(spark, sf_dir, "rating_csv_lines"))


def merge_catalog_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the catalog files into the stored catalog and return the result."""
    target = open_catalog(
        scratch_path(spark, "movies"), read_table(spark, sf_dir, "movies")
    )
    return deliver_catalog(target, read_table(spark, sf_dir, "catalog_lines"))
