"""Strict parsers for raw text fields. Malformed input returns null instead of raising.

Spark casts alone are too lenient: they trim whitespace and accept ``2005-10`` as a date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, substring, translate, when

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DASHED_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_YEAR_PATTERN = r"\A[0-9]{4}\z"
_CATALOG_ID_PATTERN = r"\A[0-9]{1,18}\z"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(pattern), text.try_cast(data_type))


def parse_id(text: Column) -> Column:
    """Parse a 64-bit id from optionally signed ASCII digits."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "bigint")


def parse_rating(text: Column) -> Column:
    """Parse a 32-bit rating from optionally signed ASCII digits. Its range is not validated."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "int")


def parse_dashed_day(text: Column) -> Column:
    """Parse a valid calendar date from ``YYYY-M-D``; month and day may be zero-padded."""
    return _cast_if_matches(text, _DASHED_DATE_PATTERN, "date")


def parse_date(text: Column) -> Column:
    """Like :func:`parse_dashed_day`, but also accept slashes as separators."""
    return parse_dashed_day(translate(text, "/", "-"))


def parse_year(text: Column) -> Column:
    """Parse a year from exactly four ASCII digits."""
    return _cast_if_matches(text, _YEAR_PATTERN, "int")


def parse_catalog_id(text: Column) -> Column:
    """Parse an unsigned id of 1 to 18 ASCII digits."""
    return _cast_if_matches(text, _CATALOG_ID_PATTERN, "bigint")


def unquote(text: Column) -> Column:
    """Unquote and unescape a fully quoted CSV field. Other values are returned unchanged."""
    length = F.length(text)
    is_quoted = (length >= 2) & text.startswith('"') & text.endswith('"')
    unquoted = replace(substring(text, 2, length - 2), lit('""'), lit('"'))
    return when(is_quoted, unquoted).otherwise(text)
