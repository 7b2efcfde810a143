"""Top-k selection and sampling that cap the size of training data and model tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    floor,
    log2,
    shiftrightunsigned,
    xxhash64,
)

from reelrank.workspace import materialize

_BINS_PER_DOUBLING = 4


def take_smallest(
    df: DataFrame, key: Column, max_rows: int, *tiebreakers: Column | str
) -> DataFrame:
    """Return the ``max_rows`` rows with the smallest ``key``, sorted. Keys must be positive.

    A plain top-k would send ``max_rows`` rows from every partition to a single task. A log-scale
    histogram of the key first filters out rows that cannot qualify, so the result is still exact.
    """
    key_bin = floor(log2(key) * _BINS_PER_DOUBLING)
    cumulative_count = 0
    for bin_id, n_rows in sorted(df.groupBy(key_bin).count().collect()):
        cumulative_count += n_rows
        if cumulative_count >= max_rows:
            df = df.filter(key_bin <= bin_id)
            break
    return df.orderBy(key, *tiebreakers).limit(max_rows)


def hash_to_uniform(*columns: str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in (0, 1]."""
    return (shiftrightunsigned(xxhash64(*columns), 11) + 1) / 2**53


def sample_labels(labels: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` ids by hash and return (doc_id, label) with a broadcast hint.

    Rows with a null id or label are dropped, and labels for duplicate ids are averaged.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("double").alias("label")
    ).dropna()
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    return broadcast(
        materialize(take_smallest(mean_labels, hash_to_uniform("doc_id"), max_rows))
    )
