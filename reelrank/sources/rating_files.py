"""Read rating history from raw block files, and read and write the flat CSV derived from it."""

import fnmatch
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelrank import defaults, filesystem
from reelrank.operators.blocks import parse_block_ratings
from reelrank.operators.chunks import skip_header_lines
from reelrank.operators.flat_lines import parse_ratings
from reelrank.operators.ratings import RATING_COLUMNS
from reelrank.sources.line_archive import scan_lines, source_file_path
from reelrank.sources.stored import is_write_complete, replace_folder
from reelrank.workspace import temporary_scratch

# Glob pattern for block files, and the flat CSV header.
BLOCK_FILES = "combined_data_*"
CSV_HEADER = "user,rating,date,item"


def require_block_files(
    spark: SparkSession, raw_folder: str, pattern: str = BLOCK_FILES
) -> list[str]:
    """List file names matching ``pattern``, raising ``FileNotFoundError`` if there are none."""
    names = fnmatch.filter(filesystem.list_names(spark, raw_folder), pattern)
    if not names:
        raise FileNotFoundError(f"no rating file matches {pattern} in {raw_folder}")
    return names


def read_rating_blocks(
    spark: SparkSession,
    raw_folder: str,
    cutoff: date | None = None,
    pattern: str = BLOCK_FILES,
) -> DataFrame:
    """Read ratings from a folder's block files, keeping only those after ``cutoff`` if given.

    Files are read by input split, so large files and blocks are spread across tasks without
    shuffling any ratings.
    """
    names = require_block_files(spark, raw_folder, pattern)
    lines = scan_lines(
        spark, [f"{raw_folder}/{filesystem.escape_glob(name)}" for name in names]
    )
    ratings = parse_block_ratings(
        lines, cutoff, source_file_path(col("file_name")), in_order=True
    )
    return ratings.select(*RATING_COLUMNS)


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read valid ratings from a flat CSV file or folder, mapping fields by position.

    Line 1 of each file is treated as its header, even if blank. Lines are read as text and cast
    afterwards, because the CSV reader's type conversions are more permissive than the format.
    """
    return parse_ratings(skip_header_lines(scan_lines(spark, path)))


def write_ratings(ratings: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ratings as flat CSV to a local or cluster path, using the given Spark save mode."""
    csv_df = ratings.select(*RATING_COLUMNS).toDF(*CSV_HEADER.split(","))
    csv_df.write.csv(path, mode=mode, header=True, dateFormat="yyyy-MM-dd")


def export_batches(
    batches: Iterable[DataFrame], path: str, first_mode: str = "errorifexists"
) -> None:
    """Write rating batches to ``path``, using ``first_mode`` for the first and appending the rest.

    Each batch is written to separate files, so rows cannot be concatenated at batch boundaries.
    """
    for index, batch in enumerate(batches):
        write_ratings(batch, path, "append" if index else first_mode)


def flat_output_path(output_folder: str, cutoff: date) -> str:
    """Return the flat CSV path for ``cutoff``. Each cutoff has its own path to avoid stale data."""
    return f"{output_folder}/ratings-after-{cutoff.isoformat()}"


def ingest_blocks(
    spark: SparkSession,
    raw_folder: str,
    output_folder: str,
    cutoff: date = defaults.CUTOFF_DATE,
) -> DataFrame:
    """Convert block files to the cutoff's flat CSV, replacing any old output, and read it back."""
    output_path = flat_output_path(output_folder, cutoff)
    with temporary_scratch(spark):
        ratings = read_rating_blocks(spark, raw_folder, cutoff)
        replace_folder(spark, output_path, lambda path: write_ratings(ratings, path))
    return read_ratings(spark, output_path)


class FlatRatings(NamedTuple):
    ratings: DataFrame
    ingested: bool


def materialize_ratings(
    spark: SparkSession,
    raw_folder: str,
    output_folder: str,
    cutoff: date = defaults.CUTOFF_DATE,
) -> FlatRatings:
    """Read the flat CSV for ``cutoff``, ingesting raw files only if no complete output exists."""
    output_path = flat_output_path(output_folder, cutoff)
    if is_write_complete(spark, output_path):
        return FlatRatings(read_ratings(spark, output_path), ingested=False)
    return FlatRatings(
        ingest_blocks(spark, raw_folder, output_folder, cutoff), ingested=True
    )
