"""General helpers for building columns."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, struct, trunc


def compute_once(**columns: Column) -> Column:
    """Wrap expensive named expressions for a ``select`` so they are evaluated only once.

    Predicate pushdown inlines projected expressions into the filter, so filtering on a parsed
    value would parse it again. A filter on a generator's output is not pushed down.
    """
    return inline(array(struct(*(expr.alias(name) for name, expr in columns.items()))))


def all_not_null(column_names: Iterable[str]) -> Column:
    """Check that all named columns are non-null, in a form that supports Parquet filter pushdown."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in column_names))


def week_start(date_col: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")
