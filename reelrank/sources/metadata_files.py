"""Metadata cache storage, with CSV import and export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from reelrank.operators.metadata import TEXT_COLUMNS, deduplicate_cache, uncached
from reelrank.sources.stored import StoredTable, replace_folder
from reelrank.sources.tables import SCHEMAS

# CSV header for the label and the four text columns.
CSV_HEADER = "movie,tagline,overview,posterpath,moviepage"
_COLUMNS = ("label", *TEXT_COLUMNS)

# A doubled quote is the only escape sequence, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_metadata(metadata: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the label and text columns as fully quoted CSV."""
    csv_df = metadata.select(*_COLUMNS).fillna("").toDF(*CSV_HEADER.split(","))
    csv_df.write.csv(path, mode=mode, quoteAll=True, emptyValue="", **_CSV_OPTIONS)


def read_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read a metadata CSV, allowing multiline records and filling missing values with ``''``."""
    schema = ", ".join(f"{name} STRING" for name in CSV_HEADER.split(","))
    return (
        spark.read.csv(path, schema, multiLine=True, **_CSV_OPTIONS)
        .toDF(*_COLUMNS)
        .fillna("")
    )


def read_metadata_as_cache(spark: SparkSession, path: str) -> DataFrame:
    """Read a metadata CSV as cache rows, with row_no preserving record order within each file."""
    return read_metadata(spark, path).select(
        monotonically_increasing_id().alias("row_no"), "*"
    )


def open_cache(
    spark: SparkSession, path: str, initial: DataFrame | None = None
) -> StoredTable:
    """Open the cache at ``path``, seeding it with ``initial`` if it does not exist yet."""
    cache = StoredTable(spark, path, SCHEMAS["metadata_cache"])
    if initial is not None and cache.version() < 0:
        cache.replace(initial)
    return cache


def append_metadata(metadata: DataFrame, cache: StoredTable) -> None:
    """Append lookup results, one row per label, skipping labels that are already cached."""
    cached_df = cache.read()
    last_row_no = cached_df.agg(coalesce(F.max("row_no"), lit(0))).first()[0]
    row_no = monotonically_increasing_id() + last_row_no + 1
    cache.add(uncached(metadata, cached_df).withColumn("row_no", row_no))


def store_lookups(metadata: DataFrame, cache: StoredTable) -> None:
    """Cache rows that came from a lookup, including empty results so they are not retried."""
    append_metadata(metadata.filter(col("origin") == "lookup"), cache)


def export_cache(cache: StoredTable, path: str) -> None:
    """Export the cache as a CSV folder, deduplicated by label, replacing any previous export."""
    deduplicated = deduplicate_cache(cache.read())
    replace_folder(
        cache.spark, path, lambda folder: write_metadata(deduplicated, folder)
    )
