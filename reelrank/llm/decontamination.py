"""Detect and remove training documents that overlap with a benchmark, using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array per shard. A binary
search for every suffix of every benchmark item yields the longest exact matches and their
positions. The search does not shuffle document text.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match
spans at least ``window`` words, or the entire item if the item is shorter.
"""

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from reelrank.llm.arrays import lists, ranges, make_struct_array
from reelrank.llm.documents import doc_key_columns, make_text_udf, anti_join_on_doc_key
from reelrank.llm.suffix_array import SEPARATOR_ID, SuffixArray
from reelrank.llm.words import ALPHANUMERIC, TokenizedTexts, split_words
from reelrank.sizing import broadcast_if_small

WINDOW_SIZE = 10
SHARD_BYTES = 2 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_SIZE,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Report each document's overlap with ``benchmark`` (item_id, text).

    The output columns are ``doc_id``, ``text_key``, ``n_words``, ``matches`` (start_word, n_words,
    item_id, item_word; positions are 0-based), ``n_hit`` (number of words covered by any match),
    ``longest_match`` and ``item_ids``.

    The benchmark is broadcast in blocks of about ``block_bytes``, with one corpus scan per block.
    Null and empty texts never match, on either side. Benchmark items are deduplicated. An item
    with a null id still matches, but is omitted from ``item_ids``. Duplicate documents each get
    their own output row. Other input columns are not read.
    """
    search_cols = _build_search_columns(benchmark, window, shard_bytes, block_bytes)
    block_results = [
        docs.select(*doc_key_columns(), inline(array(search))) for search in search_cols
    ]
    report = _merge_matches(block_results).withColumn("matches", sort_array("matches"))
    return report.withColumns(
        {
            "n_hit": _count_covered_words(col("matches")),
            "longest_match": zeroifnull(array_max("matches.n_words")),
            "item_ids": sort_array(array_compact(array_distinct("matches.item_id"))),
        }
    )


def get_longest_matches(report: DataFrame) -> DataFrame:
    """Return each matched item's longest match and location. Ties break by doc_id, then position."""
    sort_key = struct(
        (-col("n_words")).alias("fewer"), "doc_id", "start_word", "item_word"
    )
    return (
        report.select("doc_id", inline("matches"))
        .groupBy("item_id")
        .agg(F.max("n_words").alias("n_words"), F.min(sort_key).alias("place"))
        .select(
            "item_id", "n_words", "place.doc_id", "place.start_word", "place.item_word"
        )
    )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_SIZE,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return the documents with no benchmark match, unchanged. Documents without words are kept.

    The first benchmark block is applied as a filter on the scan. Only matches from the remaining
    blocks need an anti join.
    """
    first_search, *other_searches = _build_search_columns(
        benchmark, window, SHARD_BYTES, block_bytes
    )
    clean_docs = docs.where(size(first_search["matches"]) == 0)
    if not other_searches:
        return clean_docs
    matched_keys = (
        docs.where(size(search["matches"]) > 0).select(*doc_key_columns())
        for search in other_searches
    )
    return anti_join_on_doc_key(
        clean_docs, broadcast_if_small(reduce(DataFrame.union, matched_keys).distinct())
    )


def _build_search_columns(
    benchmark: DataFrame, window: int, shard_bytes: int, block_bytes: int
) -> list[Column]:
    """Build one struct column per benchmark block, with each text's ``n_words`` and ``matches``."""
    if window < 1:
        raise ValueError("window must be at least 1")
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    return_type = (
        "n_words BIGINT, matches ARRAY<STRUCT<"
        f"start_word: BIGINT, n_words: BIGINT, item_id: {id_type}, item_word: BIGINT>>"
    )
    blocks = (
        _Items.of(block.toArrow(), window) for block in _blocks(benchmark, block_bytes)
    )
    return [
        make_text_udf(partial(_search_shard, b), return_type, shard_bytes)("text")
        for b in blocks
    ]


@dataclass(frozen=True)
class _Items:
    """A block of benchmark items encoded as a single sequence of word ids."""

    ids: pa.Array
    vocabulary: pd.Index
    words: np.ndarray
    item_starts: np.ndarray
    suffix_starts: np.ndarray
    least_lengths: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, window: int) -> "_Items":
        words = split_words(table["text"].combine_chunks(), ALPHANUMERIC)
        vocabulary = pd.Index(pd.unique(words.hashes))
        word_ids, item_starts = _encode_words(words, vocabulary)
        min_lengths = np.minimum(words.counts, window)
        n_suffixes = np.where(min_lengths > 0, words.counts - min_lengths + 1, 0)
        return cls(
            ids=table["item_id"].combine_chunks(),
            vocabulary=vocabulary,
            words=word_ids,
            item_starts=item_starts,
            suffix_starts=ranges(item_starts[:-1], n_suffixes),
            least_lengths=np.repeat(min_lengths, n_suffixes),
        )


def _encode_words(
    words: TokenizedTexts, vocabulary: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word ids with separators around each text, and each text's start offset."""
    word_ids = (vocabulary.get_indexer(words.hashes) + 1).astype(np.int32)
    separators_before = np.arange(1, len(words.offsets) + 1)
    return (
        np.insert(word_ids, words.offsets, SEPARATOR_ID),
        words.offsets + separators_before,
    )


def _search_shard(items: _Items, texts: pa.Array) -> pa.Array:
    words = split_words(texts, ALPHANUMERIC)
    word_ids, text_starts = _encode_words(words, items.vocabulary)
    shard_pos, block_pos, lengths = SuffixArray.build(word_ids).maximal_matches(
        items.words, items.suffix_starts, items.least_lengths
    )
    text_idx = np.searchsorted(text_starts, shard_pos, "right") - 1
    item_idx = np.searchsorted(items.item_starts, block_pos, "right") - 1
    matches = make_struct_array(
        start_word=shard_pos - text_starts[text_idx],
        n_words=lengths,
        item_id=items.ids.take(item_idx),
        item_word=block_pos - items.item_starts[item_idx],
    )
    return make_struct_array(
        n_words=words.counts,
        matches=lists(np.searchsorted(shard_pos, text_starts), matches),
    )


def _blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items = benchmark.select("item_id", "text").where(col("text") != "")
    n_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_blocks = n_bytes // block_bytes + 1
    block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    return [items.where(block_id == i).distinct() for i in range(n_blocks)]


def _merge_matches(block_results: list[DataFrame]) -> DataFrame:
    """Append the matches from the remaining blocks to the first block's result rows."""
    first_result, *other_results = block_results
    if not other_results:
        return first_result
    other_matches = (
        reduce(DataFrame.unionByName, other_results)
        .select(
            struct("doc_id", "text_key").alias("document"),
            explode("matches").alias("one"),
        )
        .groupBy("document")
        .agg(collect_set("one").alias("later"))
    )
    return (
        first_result.withColumn("document", struct("doc_id", "text_key"))
        .join(other_matches, "document", "left")
        .withColumn("matches", coalesce(concat("matches", "later"), "matches"))
        .drop("document", "later")
    )


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. Matches must be sorted by start position."""

    def add_match(acc: Column, match: Column) -> Column:
        max_end = greatest(acc["reach"], match["start_word"] + match["n_words"])
        newly_covered = max_end - greatest(acc["reach"], match["start_word"])
        return struct(
            max_end.alias("reach"), (acc["covered"] + newly_covered).alias("covered")
        )

    zero = lit(0).cast("long")
    initial = struct(zero.alias("reach"), zero.alias("covered"))
    return aggregate(matches, initial, add_match)["covered"]
