"""The recommender's input tables, each stored as Parquet at ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "ratings": "user_id BIGINT, rating INT, rated_on DATE, item_id BIGINT",
    "rating_block_lines": "file_name STRING, line_no BIGINT, line_text STRING",
    "rating_csv_lines": "file_name STRING, line_no BIGINT, line_text STRING",
    "movies": "item_id BIGINT, release_year INT, title STRING",
    "catalog_lines": "file_name STRING, line_no BIGINT, line_bytes BINARY",
    "submissions": (
        "session_id BIGINT, seq BIGINT, label STRING, rating DOUBLE, submitted_at TIMESTAMP_NTZ"
    ),
    "search_terms": "search_id BIGINT, term STRING",
    "metadata_cache": (
        "row_no BIGINT, label STRING, tagline STRING, overview STRING, "
        "poster_url STRING, page_url STRING"
    ),
    "search_hits": (
        "title STRING, hit_rank INT, ext_id BIGINT, release_date STRING, "
        "tagline STRING, overview STRING, poster_path STRING"
    ),
    "served_recs": "user_id BIGINT, item_id BIGINT, score DOUBLE",
    "prior_user_factors": "user_id BIGINT, features ARRAY<FLOAT>",
    "prior_item_factors": "item_id BIGINT, features ARRAY<FLOAT>",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table. The explicit schema avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
