"""Double-precision vector arithmetic on array columns."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, sqrt


def dot(left: str, right: str, dim: int) -> Column:
    """Compute the dot product of two named array columns, summing in index order.

    The sum is unrolled because Spark has no codegen support for higher-order functions.
    """
    return expr(
        " + ".join(f"double({left}[{i}]) * double({right}[{i}])" for i in range(dim))
    )


def norm(vector: str, dim: int) -> Column:
    """Compute the L2 norm of a named array column."""
    return sqrt(dot(vector, vector, dim))
