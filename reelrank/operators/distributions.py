"""Distribution statistics of per-user ``good_pct``, used by the validation chart.

Users with identical counts are first aggregated into a frequency table (``tally``), so the cost
of every later step is independent of the number of users.
"""

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    exp,
    explode,
    least,
    lit,
    map_from_entries,
    max_by,
    min_by,
    sequence,
    sqrt,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from reelrank.sizing import repartition_across_cores
from reelrank.workspace import materialize

# Densities below this are rounding noise from the far tail of the kernel.
_MIN_DENSITY = 1e-300


def count_users_by_score(scores: DataFrame) -> DataFrame:
    """Count the users per method, n_good and n_hits in the output of ``user_good_pct``."""
    grouped = scores.groupBy("method", "n_good", "n_hits", "good_pct")
    return materialize(grouped.agg(count("*").alias("n_users")))


def score_means(tally: DataFrame) -> DataFrame:
    """Return the user count and mean ``good_pct`` for each method."""
    n_users = F.sum("n_users")
    mean = F.sum(col("n_users") * col("good_pct")) / n_users
    return tally.groupBy("method").agg(
        n_users.alias("n_users"), mean.alias("mean_good_pct")
    )


def score_histogram(tally: DataFrame, bins: int = 25) -> DataFrame:
    """Compute a unit-area histogram per method, with equal-width bins over the combined range.

    The last bin includes its upper edge, and a zero-width range is padded by 0.5 on each side.
    Many percentages lie exactly on a bin edge, so bins are assigned with exact integer arithmetic.
    """
    fraction = struct("n_good", "n_hits")
    min_frac, max_frac = tally.agg(
        min_by(fraction, "good_pct"), max_by(fraction, "good_pct")
    ).first()
    (low_good, low_hits), (high_good, high_hits) = min_frac or (0, 1), max_frac or (
        0,
        1,
    )
    low = 100 * low_good / low_hits
    high = 100 * high_good / high_hits

    if low == high:
        low = low - 0.5
        high = high + 0.5
        bin_no = lit(bins // 2)
    else:
        good = col("n_good").cast("decimal(38)")
        hits = col("n_hits").cast("decimal(38)")
        scaled_offset = (good * low_hits - hits * low_good) * high_hits
        scaled_range = hits * Decimal(high_good * low_hits - low_good * high_hits)
        bin_no = least(
            call_function("div", scaled_offset * bins, scaled_range), lit(bins - 1)
        )

    width = (high - low) / bins
    n_users = zeroifnull(try_element_at("filled", "bin_no"))
    return (
        tally.groupBy("method", bin_no.cast("int").alias("bin_no"))
        .agg(F.sum("n_users").alias("n_users"))
        .groupBy("method")
        .agg(
            map_from_entries(collect_list(struct("bin_no", "n_users"))).alias("filled"),
            F.sum("n_users").alias("total"),
        )
        .withColumn("bin_no", explode(sequence(lit(0), lit(bins - 1))))
        .select(
            "method",
            "bin_no",
            (low + col("bin_no") * width).alias("bin_lo"),
            (low + (col("bin_no") + 1) * width).alias("bin_hi"),
            n_users.alias("n_users"),
            (n_users / (col("total") * width)).alias("density"),
        )
    )


def score_density(tally: DataFrame, points: int = 1000) -> DataFrame:
    """Compute a Gaussian kernel density estimate per method, using Scott's rule for the bandwidth.

    The grid extends half the range beyond each end. Methods with zero variance are omitted.
    """
    value = col("good_pct")
    weight = col("n_users")
    method_stats = tally.groupBy("method").agg(
        F.sum(weight).alias("n"),
        (F.sum(weight * value) / F.sum(weight)).alias("mean"),
        F.min(value).alias("low"),
        (F.max(value) - F.min(value)).alias("range"),
    )
    stddev = sqrt(F.sum(weight * (value - col("mean")) ** 2) / (col("n") - 1))
    kde_params = (
        tally.join(method_stats.filter(col("range") > 0), "method")
        .groupBy("method", "n", "low", "range")
        .agg((stddev * col("n") ** -0.2).alias("bandwidth"))
    )

    x = col("low") + col("range") * (2 * col("point_no") / (points - 1) - 0.5)
    distance = (col("x") - value) / col("bandwidth")
    scale = col("n") * col("bandwidth") * math.sqrt(2 * math.pi)
    density = F.sum(weight * exp(-distance * distance / 2)) / scale
    return (
        repartition_across_cores(tally, value)
        .join(kde_params, "method")
        .withColumn("point_no", explode(sequence(lit(0), lit(points - 1))))
        .withColumn("x", x)
        .groupBy("method", "point_no", "x", "bandwidth", "n")
        .agg(when(density < _MIN_DENSITY, 0.0).otherwise(density).alias("density"))
        .drop("n")
    )
