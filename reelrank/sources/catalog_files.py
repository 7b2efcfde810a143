"""Catalog files: headerless ``id,year,title`` lines in ISO-8859-1."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reelrank.operators.catalog import parse_catalog_lines, with_labels


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read movies from a catalog file or folder and add their labels.

    Titles contain unquoted commas, which a CSV reader would treat as delimiters. The text reader
    preserves each line's bytes, so they can be decoded and split afterwards.
    """
    lines = spark.read.text(path, recursiveFileLookup=True)
    raw_lines = lines.select(col("value").cast("binary").alias("line_bytes"))
    return with_labels(parse_catalog_lines(raw_lines))
