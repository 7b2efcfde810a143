"""Registry of predefined queries, keyed by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelrank.plans import (
    catalog,
    evaluation,
    ingest,
    ratings,
    serving,
    sessions,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the query modules' public functions with signature ``(spark, sf_dir)``, by name."""
    return {
        name: function
        for module in (
            ingest,
            ratings,
            catalog,
            sessions,
            evaluation,
            training,
            serving,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
    }
