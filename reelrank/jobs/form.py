"""Build a rating form page for each submission, looking up metadata on cache misses."""

from pyspark.sql import DataFrame

from reelrank.functions.links import DEFAULT_SITE_URLS, SiteUrls
from reelrank.operators.metadata import (
    TEXT_COLUMNS,
    resolve_metadata,
    build_form_pages,
    with_fallback_link,
)
from reelrank.sources.metadata_files import export_cache, store_lookups
from reelrank.sources.stored import StoredTable
from reelrank.workspace import materialize


def serve_form(
    submissions: DataFrame,
    options: DataFrame,
    cache: StoredTable,
    hits: DataFrame,
    csv_path: str,
    sites: SiteUrls = DEFAULT_SITE_URLS,
) -> DataFrame:
    """Return one page per submission, including the ``origin`` of its metadata.

    Each uncached submitted option is looked up once. The results are cached, and the updated
    cache is exported to ``csv_path``. Labels not in ``options`` are never looked up.
    """
    submitted_options = options.join(
        submissions.select("label").distinct(), "label", "left_semi"
    )
    metadata = materialize(
        resolve_metadata(submitted_options, cache.read(), hits, sites)
    )
    store_lookups(metadata, cache)
    export_cache(cache, csv_path)
    page_metadata = with_fallback_link(metadata, sites).select(
        "label", "origin", *TEXT_COLUMNS
    )
    return build_form_pages(submissions, page_metadata)
