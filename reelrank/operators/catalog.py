"""Parse and upsert movie catalog updates, and map between labels and item ids.

A labelled catalog has the columns item_id, release_year, title and label. The *options* are the
movies with at least one rating, which are listed in the rating form.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    decode,
    get,
    max_by,
    split,
    struct,
    when,
    zeroifnull,
)

from reelrank.functions.columns import compute_once
from reelrank.functions.labels import item_label, split_label
from reelrank.functions.parsing import parse_catalog_id, parse_year, unquote
from reelrank.operators.ordering import number_rows
from reelrank.operators.popularity import item_popularity
from reelrank.operators.ratings import distinct_items
from reelrank.workspace import materialize

MatchMode = Literal["label", "title"]


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_bytes`` into item_id, release_year and title; drop lines without id or title.

    Only the first two commas are delimiters. A year that is not four digits becomes null.
    """
    fields = col("fields")
    movie = compute_once(
        item_id=parse_catalog_id(get(fields, 0)),
        release_year=parse_year(get(fields, 1)),
        title=unquote(get(fields, 2)),
    )
    return (
        lines.withColumn("fields", split(decode("line_bytes", "ISO-8859-1"), ",", 3))
        .select("*", movie)
        .filter(col("item_id").isNotNull() & (col("title") != ""))
        .drop("line_bytes", "fields")
    )


def merge_catalog(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest record per item, by file_name and line_no, and add an ``outcome``."""
    movie = struct("release_year", "title")
    old, new = col("old"), col("new")
    latest_updates = updates.groupBy("item_id").agg(
        max_by(movie, struct("file_name", "line_no")).alias("new")
    )
    outcome = (
        when(old.isNull(), "inserted").when(new != old, "updated").otherwise("kept")
    )
    return (
        catalog.select("item_id", movie.alias("old"))
        .join(latest_updates, "item_id", "full")
        .select("item_id", coalesce(new, old).alias("movie"), outcome.alias("outcome"))
        .select("item_id", "movie.*", "outcome")
    )


def with_labels(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn("label", item_label(col("title"), col("release_year")))


def filter_rated_items(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return the movies with at least one rating."""
    return catalog.join(distinct_items(ratings), "item_id", "left_semi")


def option_order() -> Column:
    """Return the sort key for options: year descending with nulls first, then title, then id."""
    negated_year = -col("release_year").cast("bigint")
    return struct(negated_year.alias("age"), "title", "item_id")


def catalog_options(options: DataFrame) -> DataFrame:
    """Return the options for the rating form, numbered by ``option_no``."""
    numbered = number_rows(options, [option_order()], "option_no")
    return numbered.select("option_no", "item_id", "label")


def lookup_labels(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add each row's item label, dropping rows whose item is not in the catalog."""
    labelled = df.join(catalog.select("item_id", "label"), "item_id")
    return labelled.select(*df.columns, "label")


def lookup_item_ids(
    df: DataFrame, catalog: DataFrame, match: MatchMode = "label", name: str = "item_id"
) -> DataFrame:
    """Add the lowest item id that exactly matches each row's label, or null if there is no match.

    With ``match='title'`` the label's year is ignored. ``df`` may be a streaming DataFrame.
    """
    if match not in ("label", "title"):
        raise ValueError(f"match must be 'label' or 'title', not {match!r}")
    id_lookup = catalog.groupBy(col(match).alias("_key")).agg(
        F.min("item_id").alias(name)
    )
    join_key = col("label") if match == "label" else split_label(col("label"))[0]
    return df.join(materialize(id_lookup), join_key == col("_key"), "left").drop("_key")


def flag_known_labels(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``is_known``, true if the row's label has an exact match in the catalog."""
    resolved = lookup_item_ids(df, catalog, name="_item")
    return resolved.select(*df.columns, col("_item").isNotNull().alias("is_known"))


def summarize_load_counts(popularity: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate per-item rating counts into one row of total ratings, rated items and options."""
    option_counts = catalog.groupBy("item_id").agg(count("*").alias("n_options"))
    return (
        popularity.join(option_counts, "item_id", "left")
        .agg(
            F.sum("n_ratings").alias("n_ratings"),
            count("*").alias("n_items"),
            F.sum("n_options").alias("n_options"),
        )
        .fillna(0)
    )


def catalog_coverage(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return every catalogued or rated item with its rating count and ``status``.

    The status is 'uncatalogued', 'unrated', 'ok' or 'shadowed'. A shadowed item's label resolves to
    another rated movie, so no submission can be matched to it.
    """
    rating_counts = materialize(item_popularity(ratings))
    items = catalog.join(rating_counts, "item_id", "full")
    resolved = lookup_item_ids(
        items, filter_rated_items(catalog, rating_counts), name="reached"
    )
    status = (
        when(col("label").isNull(), "uncatalogued")
        .when(col("n_ratings").isNull(), "unrated")
        .when(col("reached") < col("item_id"), "shadowed")
        .otherwise("ok")
    )
    return resolved.select(
        "item_id",
        "label",
        zeroifnull("n_ratings").alias("n_ratings"),
        status.alias("status"),
    )
