"""Movie display labels: ``title - year``, or just the title if the year is unknown."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, lit, nullif, regexp_extract, regexp_replace

_SEPARATOR = " - "
_YEAR_SUFFIX_PATTERN = _SEPARATOR + r"([0-9]{4})\z"


def item_label(title: Column, year: Column) -> Column:
    """Concatenate a title and an optional year. Labels are not unique across movies."""
    return concat_ws(_SEPARATOR, title, year.cast("string"))


def split_label(label: Column) -> tuple[Column, Column]:
    """Split a label into title and nullable year string. Only a trailing `` - YYYY`` is a year."""
    title = regexp_replace(label, _YEAR_SUFFIX_PATTERN, "")
    year = nullif(regexp_extract(label, _YEAR_SUFFIX_PATTERN, 1), lit(""))
    return title, year
