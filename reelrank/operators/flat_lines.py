"""Lines of flat rating files, ``user,rating,date,item``, given as (file_name, line_no, line_text).

Line 1 of a file is its header. There is no quoting and nothing is trimmed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, get, size, split, when, year

from reelrank.functions.columns import compute_once
from reelrank.functions.parsing import (
    parse_dashed_day,
    parse_date,
    parse_id,
    parse_rating,
)
from reelrank.operators.ratings import RATING_COLUMNS, drop_incomplete

# Maps each field, in file order, to its parser and the error code reported if parsing fails.
_FIELDS = {
    "user_id": (parse_id, "bad_user"),
    "rating": (parse_rating, "bad_rating"),
    "rated_on": (parse_dashed_day, "bad_date"),
    "item_id": (parse_id, "bad_item"),
}


def _skip_header(lines: DataFrame) -> DataFrame:
    return lines.filter(col("line_no") > 1)


def _split_fields(lines: DataFrame) -> DataFrame:
    fields = col("fields")
    return (
        lines.withColumn("fields", split("line_text", ",", len(_FIELDS) + 1))
        .withColumns({name: get(fields, index) for index, name in enumerate(_FIELDS)})
        .withColumn("has_four_fields", size(fields) == len(_FIELDS))
    )


def _parse_fields(fields: DataFrame) -> DataFrame:
    parsed_cols = {name: parse(col(name)) for name, (parse, _) in _FIELDS.items()}
    passthrough_cols = (name for name in fields.columns if name not in parsed_cols)
    return fields.select(*passthrough_cols, compute_once(**parsed_cols))


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse ``line_text`` into ratings, dropping lines with missing or malformed fields."""
    fields = _split_fields(lines).filter("has_four_fields").select(*RATING_COLUMNS)
    return drop_incomplete(_parse_fields(fields))


def parse_flat_ratings(lines: DataFrame) -> DataFrame:
    """Skip headers and parse the valid lines into ratings. Supports streaming DataFrames."""
    return parse_ratings(_skip_header(lines))


def validate_flat_lines(lines: DataFrame) -> DataFrame:
    """Return each data line with its parsed fields and first validation error (null if valid)."""
    reason = when(~col("has_four_fields"), "field_count")
    for name, (_, error_code) in _FIELDS.items():
        reason = reason.when(col(name).isNull(), error_code)
    parsed = _parse_fields(_split_fields(_skip_header(lines)))
    return parsed.select(*lines.columns, *RATING_COLUMNS, reason.alias("reason"))


def count_date_strings(lines: DataFrame) -> DataFrame:
    """Return each distinct date string with its parsed date (null if invalid) and line count."""
    date_counts = (
        _split_fields(_skip_header(lines))
        .filter(col("rated_on").isNotNull())
        .groupBy(col("rated_on").alias("day_text"))
        .agg(count("*").alias("n_lines"))
    )
    return date_counts.withColumn("rated_on", parse_date(col("day_text"))).select(
        "day_text",
        "rated_on",
        col("rated_on").cast("string").alias("iso_text"),
        year("rated_on").alias("rated_year"),
        "n_lines",
    )
