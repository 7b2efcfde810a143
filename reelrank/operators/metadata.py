"""Movie metadata enrichment from the lookup cache or the film service's search results.

The cache is append-only. The earliest row for a label takes precedence, even if it is blank: a
blank row is a negative cache entry, recording a lookup that found nothing and needs no retry.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    min_by,
    nullif,
    struct,
    substring_index,
    when,
)

from reelrank.functions.labels import split_label
from reelrank.functions.links import (
    DEFAULT_SITE_URLS,
    SiteUrls,
    item_links,
    search_link,
)
from reelrank.operators.ordering import number_rows
from reelrank.workspace import materialize

TEXT_COLUMNS = ("tagline", "overview", "poster_url", "page_url")

# Wildcard join key for "any year". A hit's year ends before the first dash, so it cannot collide.
_ANY_YEAR = "-"


def deduplicate_cache(cache: DataFrame) -> DataFrame:
    """Return the earliest cached metadata for each label, replacing nulls with ``''``."""
    return (
        cache.filter(col("label").isNotNull())
        .groupBy("label")
        .agg(min_by(struct(*TEXT_COLUMNS), "row_no").alias("first"))
        .select("label", "first.*")
        .fillna("")
    )


def uncached(df: DataFrame, cache: DataFrame) -> DataFrame:
    """Return the rows whose label is not in the cache."""
    return df.join(cache.select("label").distinct(), "label", "left_anti")


def enrich_items(
    movies: DataFrame, cache: DataFrame, sites: SiteUrls = DEFAULT_SITE_URLS
) -> DataFrame:
    """Add cached metadata by label, blank if missing. ``page_url`` falls back to a search link."""
    joined = movies.join(deduplicate_cache(cache), "label", "left").fillna(
        "", TEXT_COLUMNS
    )
    return with_fallback_link(joined, sites).select(*movies.columns, *TEXT_COLUMNS)


def with_fallback_link(
    movies: DataFrame, sites: SiteUrls = DEFAULT_SITE_URLS
) -> DataFrame:
    """Replace an empty ``page_url`` with a web search URL for the label."""
    page_url = nullif("page_url", lit(""))
    return movies.withColumn(
        "page_url", coalesce(page_url, search_link(col("label"), sites))
    )


def is_described() -> Column:
    """Check whether a row has a tagline, overview or poster. A page URL alone is not enough."""
    return expr("tagline != '' OR overview != '' OR poster_url != ''")


def filter_described(df: DataFrame) -> DataFrame:
    return df.filter(is_described())


def described_items(
    movies: DataFrame, cache: DataFrame, sites: SiteUrls = DEFAULT_SITE_URLS
) -> DataFrame:
    """Return item_id, label and ``TEXT_COLUMNS`` for movies with displayable cached metadata."""
    return filter_described(
        enrich_items(movies.select("item_id", "label"), cache, sites)
    )


def match_candidates(
    queries: DataFrame, hits: DataFrame, sites: SiteUrls = DEFAULT_SITE_URLS
) -> DataFrame:
    """Match each row of ``queries`` (label, title, release_year) to a search hit.

    Picks the top-ranked hit for the title and year, or for the title alone if the year is null.
    Adds hit_rank and ext_id (null if unmatched), ``TEXT_COLUMNS`` (blank if unmatched) and
    search_url. Hits are first deduplicated by title and year to avoid join fan-out.
    """
    year_keys = array(substring_index("release_date", "-", 1), lit(_ANY_YEAR))
    hit = struct("hit_rank", "ext_id", "tagline", "overview", "poster_path")
    top_hits = (
        hits.withColumn("_year", explode(year_keys))
        .groupBy("title", "_year")
        .agg(min_by(hit, "hit_rank").alias("hit"))
    )
    year_key = coalesce(col("release_year").cast("string"), lit(_ANY_YEAR))
    return (
        queries.withColumn("_year", year_key)
        .join(top_hits, ["title", "_year"], "left")
        .select(*queries.columns, "hit.*")
        .withColumns(item_links(col("label"), col("ext_id"), col("poster_path"), sites))
        .fillna("", TEXT_COLUMNS)
        .drop("poster_path")
    )


def look_up_labels(
    labels: DataFrame, hits: DataFrame, sites: SiteUrls = DEFAULT_SITE_URLS
) -> DataFrame:
    """Build a cache row for each label by matching its parsed title and year to the search hits."""
    title, year = split_label(col("label"))
    queries = labels.select("label", title.alias("title"), year.alias("release_year"))
    return match_candidates(queries, hits, sites).select("label", *TEXT_COLUMNS)


def resolve_metadata(
    labels: DataFrame,
    cache: DataFrame,
    hits: DataFrame,
    sites: SiteUrls = DEFAULT_SITE_URLS,
) -> DataFrame:
    """Return the metadata for each distinct label, with ``origin`` set to 'cache' or 'lookup'."""
    labels = labels.select("label").distinct()
    from_cache = labels.join(deduplicate_cache(cache), "label").withColumn(
        "origin", lit("cache")
    )
    from_lookup = look_up_labels(uncached(labels, cache), hits, sites)
    return from_cache.unionByName(from_lookup.withColumn("origin", lit("lookup")))


def build_cached_form_pages(
    submissions: DataFrame,
    options: DataFrame,
    cache: DataFrame,
    sites: SiteUrls = DEFAULT_SITE_URLS,
) -> DataFrame:
    """Build the rating form page for each submission using only cached metadata."""
    metadata = enrich_items(options.select("label").distinct(), cache, sites)
    return build_form_pages(submissions, materialize(metadata))


def build_form_pages(submissions: DataFrame, metadata: DataFrame) -> DataFrame:
    """Build one form page per submission.

    ``page_kind`` is 'described' or 'plain' if the label is in ``metadata``, otherwise 'unknown'.
    """
    pages = metadata.withColumn(
        "page_kind", when(is_described(), "described").otherwise("plain")
    )
    distinct_submissions = submissions.select("session_id", "seq", "label").distinct()
    return (
        distinct_submissions.join(pages, "label", "left")
        .fillna("unknown", ["page_kind"])
        .select("session_id", "seq", "page_kind", *metadata.drop("label").columns)
    )


def lookup_backlog(recs: DataFrame, catalog: DataFrame, cache: DataFrame) -> DataFrame:
    """Rank the recommended labels that lack displayable metadata by number of affected users.

    ``recs`` must be unique by user and item. A user can then appear twice only for a label shared
    by several movies, so only those labels need their user ids shuffled for a distinct count.
    """
    status = when(col("tagline").isNull(), "uncached").when(~is_described(), "blank")
    label_flags = catalog.groupBy("label").agg((count("*") > 1).alias("is_shared"))
    missing_metadata = (
        catalog.join(label_flags, "label")
        .join(deduplicate_cache(cache), "label", "left")
        .select("item_id", "label", "is_shared", status.alias("status"))
        .filter(col("status").isNotNull())
    )
    n_users = F.sum(when(col("user_id").isNull(), col("n_rows")).otherwise(1))
    backlog = (
        recs.join(materialize(missing_metadata), "item_id")
        .groupBy(
            "label", "status", when(col("is_shared"), col("user_id")).alias("user_id")
        )
        .agg(count("*").alias("n_rows"), F.max("score").alias("score"))
        .groupBy("label", "status")
        .agg(n_users.alias("n_users"), F.max("score").alias("best_score"))
    )
    ranked = number_rows(backlog, [desc("n_users"), "label"], "backlog_no")
    return ranked.select("backlog_no", *backlog.columns)
