"""Group near-duplicate documents by the exact Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets, so any number of copies collapses to one row.
2. Partition the sets into regions such that every similar pair shares one (see ``shingles``).
   Pivot-based partitioning cannot do this: unrelated texts are at distance 1 from every pivot.
3. Run a recursive Voronoi similarity join within each region (see ``metric_join``).
4. Take the connected components of the similarity graph as the duplicate groups.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnull,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from reelrank.llm import shingles
from reelrank.llm.documents import (
    join_on_doc_key,
    unique_column_name,
    doc_key_columns,
    anti_join_on_doc_key,
)
from reelrank.llm.metric_join import BlockCapacity, similarity_join_by_region
from reelrank.operators.components import find_component_roots
from reelrank.sizing import broadcast_if_small
from reelrank.workspace import materialize

SHINGLE_WIDTH = 5
MIN_SIMILARITY_PERCENT = 80


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = SHINGLE_WIDTH,
    percent: int = MIN_SIMILARITY_PERCENT,
    capacity: BlockCapacity = BlockCapacity(),
) -> DataFrame:
    """Return (doc_id, text_key, n_shingles, component_id, n_links, is_first) for each document.

    Two documents are linked if their similarity is at least ``percent`` / 100. ``n_links`` counts
    the other rows linked to a row, including its exact duplicates. ``component_id`` is the lowest
    id in the connected component, and is null only if all its ids are null. ``is_first`` flags the
    document with that id, with ties broken by the lowest text hash. A text without words has no
    links. Only ``doc_id`` and ``text`` are read.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive and percent from 1 to 100")
    summary = inline(array(shingles.summarize_shingle_set("text", width)))
    doc_summaries = materialize(docs.select(*doc_key_columns(), summary))
    doc_sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
    distinct_sets = materialize(
        doc_summaries.filter(col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(F.min(doc_sort_key).alias("first"), count("*").alias("copies"))
        .withColumn("set_id", monotonically_increasing_id())
    )

    candidate_sets = _build_candidate_sets(
        docs.select("doc_id", "text"), distinct_sets, width, percent
    )
    sets_by_region = candidate_sets.join(
        shingles.assign_regions(candidate_sets, percent, capacity.sets), "set_id"
    )
    groups = _assign_components(
        distinct_sets,
        materialize(similarity_join_by_region(sets_by_region, percent, capacity)),
    )

    canonical_doc = coalesce("first", doc_sort_key)
    return doc_summaries.join(materialize(groups), "digest", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        canonical_doc["doc_id"].alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
        canonical_doc.eqNullSafe(doc_sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WIDTH, percent: int = MIN_SIMILARITY_PERCENT
) -> DataFrame:
    """Keep one unchanged copy of each group's canonical document, plus all texts without words."""
    duplicate_keys = broadcast_if_small(
        find_near_duplicate_groups(docs, width, percent)
        .filter(col("n_links") > 0)
        .groupBy("doc_id", "text_key", "is_first")
        .count()
        .filter(~col("is_first") | (col("count") > 1))
    )
    unique_docs = anti_join_on_doc_key(docs, duplicate_keys)
    canonical_keys = duplicate_keys.filter("is_first")
    if canonical_keys.isEmpty():
        return unique_docs
    canonical_copies = join_on_doc_key(
        docs, canonical_keys, unique_column_name(docs, "repeated"), "left_semi"
    )
    return unique_docs.union(canonical_copies.dropDuplicates(["doc_id", "text"]))


def _build_candidate_sets(
    docs: DataFrame, distinct_sets: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return (set_id, copies, shingles) for each distinct set that may be similar to another."""
    candidates = shingles.drop_isolated(distinct_sets, docs, width, percent)
    candidate_keys = candidates.select(
        "first.doc_id", "first.text_key", "set_id", "copies"
    )
    return materialize(
        join_on_doc_key(docs, broadcast_if_small(candidate_keys), "class", "inner")
        .select("class.set_id", "class.copies", "text")
        .dropDuplicates(["set_id"])
        .select(
            "set_id", "copies", shingles.shingle_set("text", width).alias("shingles")
        )
    )


def _assign_components(distinct_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return (digest, first, n_links) per set; ``first`` is its component's canonical document."""
    edges = links.select(col("set_id").alias("high"), col("root").alias("low"))
    roots = find_component_roots(edges).withColumnRenamed("node", "set_id")
    degrees = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    sets_with_roots = (
        distinct_sets.join(roots, "set_id", "left")
        .join(degrees, "set_id", "left")
        .select(
            "digest",
            "first",
            coalesce("root", "set_id").alias("root"),
            (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
        )
    )
    canonical_docs = materialize(
        sets_with_roots.groupBy("root").agg(F.min("first").alias("first"))
    )
    return sets_with_roots.drop("first").join(canonical_docs, "root").drop("root")
