"""Column expressions for a movie's page, poster and search URLs."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, replace, url_encode, when


@dataclass(frozen=True)
class SiteUrls:
    """Base URLs for movie pages, posters and web search."""

    page: str = "https://films.example/movie/"
    poster: str = "https://img.example/original"
    search: str = "https://search.example/?q="


DEFAULT_SITE_URLS = SiteUrls()


def _build_url(base_url: str, suffix: Column) -> Column:
    return when(suffix != "", concat(lit(base_url), suffix)).otherwise("")


def search_link(label: Column, sites: SiteUrls = DEFAULT_SITE_URLS) -> Column:
    """Build a web search URL for the label, used as a fallback when a movie has no page."""
    return concat(lit(sites.search), url_encode(replace(label, lit("- "))))


def item_links(
    label: Column,
    ext_id: Column,
    poster_path: Column,
    sites: SiteUrls = DEFAULT_SITE_URLS,
) -> dict[str, Column]:
    """Return page, poster and search URLs keyed by column name. Missing URLs are empty strings."""
    return {
        "page_url": _build_url(sites.page, ext_id.cast("string")),
        "poster_url": _build_url(sites.poster, poster_path),
        "search_url": search_link(label, sites),
    }
