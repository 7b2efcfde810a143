"""Queries for the movie catalog, search and metadata."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reelrank.functions.labels import split_label
from reelrank.operators import catalog, metadata, search
from reelrank.plans.inputs import complete_ratings, labelled_movies, rated_movies
from reelrank.sources.metadata_files import (
    append_metadata,
    open_cache,
    read_metadata,
    write_metadata,
)
from reelrank.sources.tables import read_table
from reelrank.workspace import materialize, scratch_path


def catalog_options(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ordered rating form options, based on the stored ratings."""
    return catalog.catalog_options(rated_movies(spark, sf_dir))


def catalog_coverage_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each item as unrated, uncatalogued, shadowed by a duplicate label, or ok."""
    return catalog.catalog_coverage(
        labelled_movies(spark, sf_dir), complete_ratings(spark, sf_dir)
    )


def search_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ordered autocomplete matches for each search term."""
    terms = read_table(spark, sf_dir, "search_terms")
    return search.search_catalog(rated_movies(spark, sf_dir), terms)


def unknown_label_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report submitted labels that the form rejects, with the closest matching option."""
    options = materialize(rated_movies(spark, sf_dir))
    return search.unknown_labels(read_table(spark, sf_dir, "submissions"), options)


def items_for_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse submitted labels into title and year, and look up item IDs by label and by title."""
    options = materialize(rated_movies(spark, sf_dir))
    title, year = split_label(col("label"))
    parsed_labels = _submitted_labels(spark, sf_dir).select(
        "label", title.alias("title"), year.cast("int").alias("release_year")
    )
    label_matches = catalog.lookup_item_ids(
        parsed_labels, options, "label", "item_by_label"
    )
    return catalog.lookup_item_ids(label_matches, options, "title", "item_by_title")


def described_movies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return movies that have a cached tagline, overview or poster."""
    cache = read_table(spark, sf_dir, "metadata_cache")
    return metadata.described_items(labelled_movies(spark, sf_dir), cache).drop(
        "page_url"
    )


def match_search_hits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match each option to a metadata service search hit, with page, poster and search URLs."""
    hits = read_table(spark, sf_dir, "search_hits")
    return metadata.match_candidates(rated_movies(spark, sf_dir), hits).select(
        "item_id", "label", "hit_rank", "ext_id", "page_url", "poster_url", "search_url"
    )


def refresh_metadata_cache(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add metadata for uncached submitted movies and return the cache, deduplicated by label."""
    initial_cache = read_table(spark, sf_dir, "metadata_cache")
    cache = open_cache(spark, scratch_path(spark, "cache"), initial_cache)
    movies = labelled_movies(spark, sf_dir)
    submitted = _submitted_labels(spark, sf_dir).join(movies, "label", "left_semi")
    hits = read_table(spark, sf_dir, "search_hits")
    append_metadata(
        metadata.look_up_labels(metadata.uncached(submitted, initial_cache), hits),
        cache,
    )

    existing_labels = initial_cache.select(
        "label", lit(False).alias("is_new")
    ).distinct()
    refreshed = metadata.deduplicate_cache(cache.read())
    return refreshed.join(existing_labels, "label", "left").fillna(True, ["is_new"])


def metadata_csv_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the metadata cache to CSV and read it back, preserving all text."""
    path = scratch_path(spark, "metadata")
    write_metadata(read_table(spark, sf_dir, "metadata_cache"), path)
    return read_metadata(spark, path)


def metadata_lookup_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return recommended movies that lack metadata, ranked by the number of users served."""
    return metadata.lookup_backlog(
        read_table(spark, sf_dir, "served_recs"),
        labelled_movies(spark, sf_dir),
        read_table(spark, sf_dir, "metadata_cache"),
    )


def _submitted_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    labels = read_table(spark, sf_dir, "submissions").select("label")
    return labels.filter(col("label").isNotNull()).distinct()
