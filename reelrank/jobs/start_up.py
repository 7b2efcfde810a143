"""Startup job: load the ratings and the movies available for rating from a data directory.

The data directory holds block files in ``raw/``, catalog files in ``catalog/`` and, for demo mode,
prebuilt flat files in ``sample/``. Ingested ratings are stored in ``flat/``.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession

from reelrank import defaults
from reelrank.operators.catalog import summarize_load_counts, filter_rated_items
from reelrank.operators.popularity import item_popularity
from reelrank.sources.catalog_files import read_catalog
from reelrank.sources.rating_files import (
    materialize_ratings,
    read_ratings,
    require_block_files,
)
from reelrank.workspace import materialize

RAW = "raw"
CATALOG = "catalog"
SAMPLE = "sample"
FLAT = "flat"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StartupData:
    """Data loaded at startup. ``counts`` has the fields n_ratings, n_items and n_options."""

    ratings: DataFrame
    options: DataFrame
    counts: Row


def start_up(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = defaults.CUTOFF_DATE,
    demo: bool = False,
    catalog: DataFrame | None = None,
) -> StartupData:
    """Load ratings and options, ingesting the raw files if this cutoff has no flat CSV yet.

    Demo mode reads the sample as is and needs no raw files. If provided, a labelled ``catalog`` is
    used instead of the catalog files in ``data_dir``.
    """
    if demo:
        ratings = read_ratings(spark, f"{data_dir}/{SAMPLE}")
    else:
        raw_dir = f"{data_dir}/{RAW}"
        flat_dir = f"{data_dir}/{FLAT}"
        require_block_files(spark, raw_dir)
        ratings = materialize_ratings(spark, raw_dir, flat_dir, cutoff).ratings
    if catalog is None:
        catalog = read_catalog(spark, f"{data_dir}/{CATALOG}")

    popularity = materialize(item_popularity(ratings))
    counts = summarize_load_counts(popularity, catalog).first()
    logger.info("loaded %d ratings and %d options", counts.n_ratings, counts.n_options)
    return StartupData(ratings, filter_rated_items(catalog, popularity), counts)
