"""Mix sources to target weights using hash-based sampling, without sorting the documents.

Each document gets a sampling hash (``draw``) from its id and text. A source is repeated for as many
full epochs as fit its target, and the remainder is filled with documents whose hash is below a
threshold. To find the threshold, sizes are aggregated by source and hash prefix. Only the bucket
containing the target is then refined with a longer prefix, until it holds a single hash value.

All budgets use the same hashes, so a smaller mix is always a subset of a larger one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from reelrank.llm.documents import unique_column_name
from reelrank.operators.ordering import number_rows
from reelrank.sizing import broadcast_if_small
from reelrank.workspace import materialize

_SAMPLE_HASH_BITS = 60
BUCKET_BITS = 10


def compute_doc_sizes(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Materialize (doc_id, source, size, draw) so that the text is scanned only once.

    ``size`` is the number of words separated by ASCII whitespace, or 0 for null text.
    """
    size = zeroifnull(regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))).cast("long")
    return materialize(docs.select("doc_id", "source", size.alias("size"), draw(seed)))


def draw(seed: int = 0) -> Column:
    """Return the hash that determines a document's sampling order within its source."""
    hashed = xxhash64(lit(seed), "doc_id", "text")
    return shiftrightunsigned(hashed, 64 - _SAMPLE_HASH_BITS).alias("draw")


def assign_cyclic_weights(doc_sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning ``weights`` round-robin in code point order, null last."""
    sources = doc_sizes.select("source").distinct()
    numbered = number_rows(sources, [asc_nulls_last("source")], "position")
    weight_index = ((col("position") - 1) % len(weights)).cast("int")
    return numbered.select(
        "source", lit([float(w) for w in weights])[weight_index].alias("weight")
    )


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_epochs: float,
    bucket_bits: int = BUCKET_BITS,
) -> DataFrame:
    """Return (source, budget, source_size, target, epochs, threshold) for each source and budget.

    A budget is a multiple of the total corpus size, allocated by ``weights`` (source, weight).
    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed
    to the other sources by weight. Null is treated as a regular source. Sources without a positive
    weight get a target of 0, and multiple weights for the same source are summed.

    The boundary document is included if that brings the total closer to the target, so each source
    is within half a document of its target. Duplicate rows share a hash and are included or
    excluded together.
    """
    sources = _aggregate_sources(doc_sizes, weights)
    targets = [
        _allocate_budget(sources, budget, max_epochs)
        for budget in dict.fromkeys(budgets)
    ]
    epochs = zeroifnull(floor(try_divide("target", "source_size")))
    search_state = reduce(DataFrame.unionByName, targets).withColumns(
        {
            "epochs": epochs,
            "missing": col("target") - epochs * col("source_size"),
            "bucket": lit(0).cast("long"),
        }
    )
    search_state = search_state.withColumn(
        "threshold", when(col("missing") <= 0, col("bucket"))
    )
    search_state = broadcast_if_small(search_state)

    for prefix_bits in range(0, _SAMPLE_HASH_BITS, bucket_bits):
        unresolved = search_state.filter(col("threshold").isNull())
        if unresolved.isEmpty():
            break
        refined = _refine_boundary_buckets(
            doc_sizes, unresolved, prefix_bits, prefix_bits + bucket_bits
        )
        resolved = search_state.filter(col("threshold").isNotNull())
        search_state = broadcast_if_small(refined.unionByName(resolved))
    return search_state.select(
        "source", "budget", "source_size", "target", "epochs", "threshold"
    )


def plan_default_mix(doc_sizes: DataFrame) -> DataFrame:
    """Plan a mix of 1.5x the corpus size, with cyclic weights 5, 2, 1 and at most two epochs."""
    return plan_mix(
        doc_sizes,
        assign_cyclic_weights(doc_sizes, (5, 2, 1)),
        budgets=[1.5],
        max_epochs=2,
    )


def with_copy_counts(df: DataFrame, plan: DataFrame, sample_hash: Column) -> DataFrame:
    """Add ``budget``, ``source_size``, ``target`` and ``copies``, repeating each row per budget."""
    plan_col_name = unique_column_name(df, "planned")
    plan_struct = col(plan_col_name)
    same_source = col("source").eqNullSafe(plan_struct["source"])
    new_columns = {
        column: plan_struct[column] for column in ("budget", "source_size", "target")
    }
    new_columns["copies"] = plan_struct["epochs"] + (
        sample_hash < plan_struct["threshold"]
    ).cast("long")
    joined = df.join(plan.select(struct("*").alias(plan_col_name)), same_source)
    return joined.withColumns(new_columns).drop(plan_col_name)


def sample_mix(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Apply a single-budget plan, returning one row per sampled copy with a zero-based ``epoch``.

    ``seed`` must match the one passed to ``compute_doc_sizes``. Documents without words use none of
    the budget and are sampled by hash like any other.
    """
    hashed_docs = docs.drop("epoch").select(
        "source", draw(seed), struct("*").alias("document")
    )
    sampled = with_copy_counts(hashed_docs, plan, col("draw")).filter(col("copies") > 0)
    epoch = explode(sequence(lit(0), col("copies") - 1))
    return sampled.select("document.*", epoch.alias("epoch"))


def _aggregate_sources(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    source_weights = weights.select("source", col("weight").cast("double"))
    return materialize(
        doc_sizes.select("source", "size")
        .unionByName(source_weights, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("size").alias("source_size"),
            greatest(F.sum("weight"), lit(0.0)).alias("weight"),
        )
        .filter(col("source_size").isNotNull())
    )


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate the budget by weighted water-filling until it is spent or every source is capped."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        remaining_budget = budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            break
        level = next_level
    target = least(cap, weight * level).alias("target")
    return sources.select(
        "source", lit(float(budget)).alias("budget"), "source_size", target
    )


def _refine_boundary_buckets(
    doc_sizes: DataFrame,
    search_state: DataFrame,
    prefix_bits: int,
    next_prefix_bits: int,
) -> DataFrame:
    """Split each boundary bucket and keep the sub-bucket where the running size hits the target."""

    def hash_prefix(n_bits: int) -> Column:
        return shiftright("draw", max(_SAMPLE_HASH_BITS - n_bits, 0))

    docs = doc_sizes.select(col("source").alias("of_source"), "size", "draw")
    same_source = col("of_source").eqNullSafe(col("source"))
    plan_columns = ["source", "budget", "source_size", "target", "epochs"]
    histogram = (
        docs.filter(col("size") > 0)
        .join(search_state, same_source & (hash_prefix(prefix_bits) == col("bucket")))
        .groupBy(
            *plan_columns, "missing", hash_prefix(next_prefix_bits).alias("bucket")
        )
        .agg(
            F.sum("size").alias("size"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
    )
    size, remaining = col("size"), col("missing")
    preceding_size = (
        F.sum(size).over(Window.partitionBy("source", "budget").orderBy("bucket"))
        - size
    )
    include_boundary = (2 * remaining >= size).cast("long")
    threshold = when(col("low") == col("high"), col("low") + include_boundary)
    return (
        histogram.withColumn("missing", remaining - preceding_size)
        .filter((remaining > 0) & (remaining <= size))
        .select(*plan_columns, "missing", "bucket", threshold.alias("threshold"))
    )
