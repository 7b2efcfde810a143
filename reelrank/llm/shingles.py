"""Build word shingle sets and partition them into blocking regions for the similarity join.

Text is split on ASCII whitespace, with A-Z lowercased. A shingle is the 64-bit hash of ``width``
consecutive words. A shorter text produces a single shingle, and a text without words has none.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    inline,
    posexplode,
    sort_array,
    zeroifnull,
)

from reelrank.llm.arrays import (
    distinct_per_list,
    list_sums,
    lists,
    counts_to_offsets,
    ranges,
    make_struct_array,
)
from reelrank.llm.documents import make_text_udf
from reelrank.llm.words import (
    NON_SPACE,
    hash_word_ranges,
    splitmix64_finalize,
    split_words,
)
from reelrank.operators.components import find_component_roots
from reelrank.sizing import broadcast_if_small, never_broadcast
from reelrank.workspace import materialize

# The prefilter samples this multiple of the fraction of a set that must be unique to prune it.
_PROBE_MARGIN = 1.6


def summarize_shingle_set(text: Column | str, width: int) -> Column:
    """Return a struct of the set size, ``n_shingles``, and a 128-bit ``digest`` of its shingles."""
    return_type = "n_shingles BIGINT, digest STRUCT<low: BIGINT, high: BIGINT>"
    return make_text_udf(partial(_summarize_shingles, width), return_type)(text)


def shingle_set(text: Column | str, width: int) -> Column:
    """Return an array of the text's distinct shingles."""
    return make_text_udf(partial(_list_shingles, width), "ARRAY<BIGINT>")(text)


def drop_isolated(
    distinct_sets: DataFrame, docs: DataFrame, width: int, percent: int
) -> DataFrame:
    """Prune the ``distinct_sets`` (digest, n_shingles) of ``docs`` that cannot match another set.

    A set is pruned if the number of shingles unique to it exceeds :func:`max_missing_shingles`.
    Sampling part of the hash space finds enough unique shingles for most sets. Inconclusive sets
    stay in the join, so the sampling fraction never affects the final result.
    """
    return_type = "owner BIGINT, shingles ARRAY<BIGINT>"
    sample_udf = make_text_udf(
        partial(_sample_shingles, width, _PROBE_MARGIN * (100 - percent) / 100),
        return_type,
    )
    unique_shingle_counts = (
        docs.select(inline(array(sample_udf("text"))))
        .select("owner", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter(col("owner") == col("last_owner"))
        .groupBy("owner")
        .agg(count("*").alias("n_private"))
    )
    # The owner key is the low half of the digest. If two sets collide, their counts are unreliable.
    has_unique_key = count("*").over(Window.partitionBy("owner")) == 1
    is_isolated = has_unique_key & (
        zeroifnull("n_private") > max_missing_shingles(col("n_shingles"), percent)
    )
    return (
        distinct_sets.withColumn("owner", col("digest.low"))
        .join(unique_shingle_counts, "owner", "left")
        .withColumn("is_isolated", is_isolated)
        .filter(~col("is_isolated"))
        .select(*distinct_sets.columns)
    )


def assign_regions(sets: DataFrame, percent: int, most_sets: int) -> DataFrame:
    """Assign ``sets`` (set_id, shingles) to regions so that each similar pair is compared once.

    Returns (set_id, region, guest). A region is a connected component of
    :func:`_prefix_filter_edges`; sets without edges are omitted. A sparsely connected region (such
    as a chain) with more than ``most_sets`` sets is split into one region per owner. ``guest`` then
    lists a set's lower owner ids, so that two sets are compared only under their lowest shared
    owner.
    """
    edges = materialize(_prefix_filter_edges(sets, percent))
    members = explode(array("node", "root")).alias("set_id")
    components = find_component_roots(edges.toDF("high", "low"))
    regions = components.select(members, col("root").alias("region")).distinct()

    owner_degrees = edges.groupBy(col("owner").alias("set_id")).agg(
        count("*").alias("n")
    )
    regions_to_split = broadcast_if_small(
        regions.join(owner_degrees, "set_id", "left")
        .groupBy("region")
        .agg(count("*").alias("n"), F.sum(F.pow("n", 2)).alias("comparisons"))
        .filter((col("n") > most_sets) & (2 * col("comparisons") < F.pow("n", 2)))
    )
    empty_array = array().cast("array<bigint>")
    unsplit_regions = regions.join(regions_to_split, "region", "left_anti").withColumn(
        "guest", empty_array
    )
    if regions_to_split.isEmpty():
        return unsplit_regions
    split_regions = (
        edges.join(regions.join(regions_to_split, "region"), "set_id", "left_semi")
        .groupBy("set_id")
        .agg(sort_array(collect_list("owner")).alias("owners"))
        .select("*", posexplode("owners").alias("n_lower", "region"))
        .select("set_id", "region", F.slice("owners", 1, "n_lower").alias("guest"))
    )
    return unsplit_regions.unionByName(split_regions)


def _prefix_filter_edges(sets: DataFrame, percent: int) -> DataFrame:
    """Return (set_id, owner) edges such that any two similar sets share an owner.

    With shingles sorted by ascending frequency, at most :func:`max_missing_shingles` shingles
    precede the first shared one in either set. Each set gets an edge to the owner of every shared
    shingle in that prefix, where the owner is the lowest id of a set containing the shingle.
    """
    size = F.size("shingles").alias("size")
    shingle = explode("shingles").alias("shingle")
    postings = sets.select("set_id", size, "shingles").select("set_id", "size", shingle)
    shared_shingles = materialize(
        postings.groupBy("shingle")
        .agg(count("*").alias("n_sets"), F.min("set_id").alias("owner"))
        .filter(col("n_sets") > 1)
    )
    frequency_window = Window.partitionBy("set_id").orderBy(
        desc("n_sets"), desc("owner")
    )
    return (
        postings.join(never_broadcast(shared_shingles), "shingle")
        .groupBy("set_id", "size", "n_sets", "owner")
        .count()
        .withColumn("n_rarer", col("size") - F.sum("count").over(frequency_window))
        .filter(col("n_rarer") <= max_missing_shingles(col("size"), percent))
        .select("set_id", "owner")
        .distinct()
    )


def max_missing_shingles(size: Column, percent: int) -> Column:
    """Return the maximum number of a set's shingles that can be missing from a similar set."""
    return floor(size.cast("long") * (100 - percent) / 100)


def _distinct_shingles(width: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts, NON_SPACE)
    widths = np.minimum(words.counts, width)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = ranges(words.offsets[:-1], counts)
    hashes = hash_word_ranges(words.hashes, starts, starts + np.repeat(widths, counts))
    shingles, _, offsets = distinct_per_list(hashes, counts_to_offsets(counts))
    return shingles, offsets


def _summarize_shingles(width: int, texts: pa.Array) -> pa.Array:
    shingles, offsets = _distinct_shingles(width, texts)
    low, high = (
        list_sums(hashes, offsets).view(np.int64)
        for hashes in (shingles, splitmix64_finalize(shingles))
    )
    return make_struct_array(
        n_shingles=np.diff(offsets), digest=make_struct_array(low=low, high=high)
    )


def _list_shingles(width: int, texts: pa.Array) -> pa.Array:
    shingles, offsets = _distinct_shingles(width, texts)
    return lists(offsets, shingles.view(np.int64))


def _sample_shingles(width: int, hash_share: float, texts: pa.Array) -> pa.Array:
    shingles, offsets = _distinct_shingles(width, texts)
    sampled_indices = np.flatnonzero(
        shingles <= min(int(hash_share * 2**64), 2**64 - 1)
    )
    return make_struct_array(
        owner=list_sums(shingles, offsets).view(np.int64),
        shingles=lists(
            np.searchsorted(sampled_indices, offsets),
            shingles[sampled_indices].view(np.int64),
        ),
    )
