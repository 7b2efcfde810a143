"""Read the corpus tables, each stored as Parquet at ``<folder>/<name>.parquet``.

- ``documents``: doc_id, text, lang, source, n_chars
- ``labels``: doc_id, quality (0 or 1), toxic (0 or 1), for a subset of the documents
- ``benchmark``: item_id, text
"""

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table using its stored schema."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
