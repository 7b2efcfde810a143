"""Deduplicate passages with a sliding window of sentences, as in C4 (Raffel et al., 2020).

Each span of consecutive sentences is hashed, and the hashes are joined across the whole corpus.
A span's first occurrence is the one with the lowest ``doc_id``, then the lowest position.
Sentences covered by any other occurrence are removed.

A sentence ends at a line break, at a full-width terminator, or at any other terminator followed by
whitespace (optionally after a few closing quotes, brackets or markup characters). Unpunctuated
text, such as a transcript, is split by content-defined chunking: a boundary goes before each word
whose hash is a local minimum, so copies are split the same way regardless of their offset. Spans
are compared word by word, ignoring ASCII case and the amount of whitespace.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    inline,
    make_valid_utf8,
    sort_array,
    struct,
    substring,
    when,
    zeroifnull,
    zip_with,
)

from reelrank.llm.arrays import run_start_mask, lists, ranges, make_struct_array
from reelrank.llm.documents import (
    join_on_doc_key,
    bind,
    unique_column_name,
    doc_key_columns,
    make_text_udf,
)
from reelrank.llm.words import (
    NON_SPACE,
    TokenizedTexts,
    hash_word_ranges,
    splitmix64_finalize,
    split_words,
)
from reelrank.sizing import never_broadcast
from reelrank.workspace import materialize

_SPANS_SCHEMA = "ARRAY<STRUCT<span: BIGINT, start: INT, n_bytes: INT, again: BOOLEAN>>"
# Sentence-ending punctuation, and the closing characters that may follow it (up to a limit).
_SENTENCE_TERMINATORS = ".!?…।॥؟۔።"
_CLOSERS, _MOST_CLOSERS = "\"'”“’‘»«)]}*_~`#$%&", 4
# In run-on text, a word starts a sentence if it hashes lower than this many words on each side.
_NEIGHBOURS = 3


@dataclass(frozen=True)
class SpanConfig:
    """Thresholds for grouping consecutive sentences into spans.

    A span normally has ``sentences`` sentences. If it has fewer than ``min_words`` words, it is
    extended with adjacent sentences, since short sequences like "Yes. No. Thanks." recur without
    being copied. Fewer sentences also form a span if they total at least ``long_words`` words. A
    sentence of more than ``run_on_words`` words is treated as run-on text and split into several.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 40
    run_on_words: int = 50


def find_repeated_passages(
    docs: DataFrame, rule: SpanConfig = SpanConfig()
) -> DataFrame:
    """Return the UTF-8 byte ranges (doc_id, text_key, start, end) of non-first span occurrences."""
    hash_spans_udf = make_text_udf(partial(_hash_spans, rule), _SPANS_SCHEMA)
    spans = materialize(docs.select(*doc_key_columns(), inline(hash_spans_udf("text"))))

    # Partial aggregation reduces a hot span to one row per task. Materializing the result gives
    # the join a plan shape that lets adaptive query execution (AQE) split skewed partitions.
    repeated_spans = materialize(
        spans.groupBy("span")
        .agg(F.min("doc_id").alias("first_doc"), count("*").alias("n"))
        .where(col("n") > 1)
        .drop("n")
    )
    end = col("start") + col("n_bytes")
    duplicate_ranges = (
        spans.join(repeated_spans, "span")
        .where(col("again") | ~col("doc_id").eqNullSafe(col("first_doc")))
        .select("doc_id", "text_key", "start", end.alias("end"))
    )
    return _merge_overlaps(duplicate_ranges)


def remove_repeated_spans(
    docs: DataFrame, rule: SpanConfig = SpanConfig()
) -> DataFrame:
    """Return every document with duplicate passages removed from ``text``.

    Adds ``removed``, the byte ranges removed from the original text, and ``n_chars_removed``. Null
    text stays null, and a fully duplicated document is kept with empty text. Null ids sort last.
    Rows that share an id, including null, tie for the first occurrence and are not deduplicated
    against each other.
    """
    ranges_by_doc = (
        find_repeated_passages(docs, rule)
        .groupBy("doc_id", "text_key")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("ranges"))
    )
    temp_col = unique_column_name(docs, "cuts")
    text = make_valid_utf8("text")
    removed_ranges = col(temp_col)["ranges"]
    deduped_text = when(removed_ranges.isNull(), text).otherwise(
        _remove_byte_ranges(text, removed_ranges)
    )
    output_columns = {
        "text": deduped_text,
        "removed": coalesce(removed_ranges, array()),
        "n_chars_removed": zeroifnull(F.length(text) - F.length(deduped_text)).cast(
            "long"
        ),
    }
    return (
        join_on_doc_key(docs, never_broadcast(ranges_by_doc), temp_col, "left")
        .withColumns(output_columns)
        .drop(temp_col)
    )


def _merge_overlaps(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id", "text_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") > prev_max_end)
        .withColumn("passage", count_if("opens").over(doc_window))
        .groupBy("doc_id", "text_key", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("passage")
    )


def _remove_byte_ranges(text: Column, byte_ranges: Column) -> Column:
    """Remove the given sorted byte ranges from ``text``."""

    def get_remaining_segments(data: Column) -> Column:
        starts = array_prepend(byte_ranges["end"], 0)
        ends = array_append(byte_ranges["start"], F.length(data))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )

    return array_join(bind(text.cast("binary"), get_remaining_segments), "")


def _hash_spans(rule: SpanConfig, texts: pa.Array) -> pa.Array:
    # A full-width terminator and its replacement are both three bytes, so offsets are preserved.
    words = split_words(pc.replace_substring_regex(texts, "[。！？]", ".  "), NON_SPACE)
    start_word, end_word = _span_word_ranges(
        rule, _split_long_sentences(rule, words, _sentence_bounds(words))
    )
    word_to_text = words.owners
    within_text = word_to_text[start_word] == word_to_text[end_word - 1]
    start_word = start_word[within_text]
    end_word = end_word[within_text]
    text_idx = word_to_text[start_word]

    span_hashes = hash_word_ranges(words.hashes, start_word, end_word)
    start_byte = words.starts[start_word]
    end_byte = np.minimum(
        np.append(words.starts, len(words.raw))[end_word], words.text_ends[text_idx]
    )
    spans = make_struct_array(
        span=span_hashes.view(np.int64),
        start=(start_byte - words.text_starts[text_idx]).astype(np.int32),
        n_bytes=(end_byte - start_byte).astype(np.int32),
        again=pd.Index(
            span_hashes ^ splitmix64_finalize(text_idx.astype(np.uint64))
        ).duplicated(),
    )
    return lists(np.searchsorted(start_word, words.offsets), spans)


def _sentence_bounds(words: TokenizedTexts) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count."""
    ends = words.ends
    for _ in range(_MOST_CLOSERS):
        ends = ends - _trailing_char_widths(words.raw, ends, _CLOSERS)
    is_boundary = np.append(
        True, _trailing_char_widths(words.raw, ends, _SENTENCE_TERMINATORS) > 0
    )
    line_breaks = np.flatnonzero((words.raw == ord("\n")) | (words.raw == ord("\r")))
    is_boundary[np.searchsorted(words.starts, line_breaks)] = True
    is_boundary[words.offsets] = True
    return np.flatnonzero(is_boundary)


def _trailing_char_widths(raw: np.ndarray, ends: np.ndarray, chars: str) -> np.ndarray:
    """Return the byte width of the character before each end offset, or 0 if not in ``chars``."""
    encoded = [list(char.encode()) for char in chars]
    candidates = np.flatnonzero(np.isin(raw[ends - 1], [char[-1] for char in encoded]))
    trailing_bytes = raw[
        ends[candidates] + np.arange(-max(map(len, encoded)), 0)[:, None]
    ]
    widths = np.zeros_like(ends)
    for char in encoded:
        widths[
            candidates[(trailing_bytes[-len(char) :] == np.c_[char]).all(axis=0)]
        ] = len(char)
    return widths


def _split_long_sentences(
    rule: SpanConfig, words: TokenizedTexts, bounds: np.ndarray
) -> np.ndarray:
    """Return ``bounds`` plus boundaries inside run-on text, which depend only on nearby words."""
    lengths = np.diff(bounds)
    is_run_on = lengths > max(rule.run_on_words, 2 * _NEIGHBOURS)
    candidates = ranges(
        bounds[:-1][is_run_on] + _NEIGHBOURS, lengths[is_run_on] - 2 * _NEIGHBOURS
    )
    for step in range(1, _NEIGHBOURS + 1):
        neighbour_min = np.minimum(
            words.hashes[candidates - step], words.hashes[candidates + step]
        )
        candidates = candidates[words.hashes[candidates] < neighbour_min]
    return np.sort(np.concatenate([bounds, candidates]))


def _span_word_ranges(
    rule: SpanConfig, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted word ranges of all spans, including those that cross text boundaries.

    Spans extend forwards and backwards from every boundary, so both ends of a passage are covered.
    """
    bound_idx = np.arange(len(bounds))
    min_ends = np.searchsorted(bounds, bounds + rule.min_words)
    max_starts = np.searchsorted(bounds, bounds - rule.min_words, "right") - 1
    sentence_ranges = [
        (bound_idx, np.maximum(bound_idx + rule.sentences, min_ends)),
        (np.minimum(bound_idx - rule.sentences, max_starts), bound_idx),
    ]
    for length in range(1, rule.sentences):
        long_starts = np.flatnonzero(
            bounds[length:] - bounds[:-length] >= rule.long_words
        )
        sentence_ranges.append((long_starts, long_starts + length))

    starts, ends = np.concatenate(sentence_ranges, axis=1)
    keys = np.sort((starts * len(bounds) + ends)[(starts >= 0) & (ends < len(bounds))])
    starts, ends = np.divmod(keys[run_start_mask(keys)], len(bounds))
    return bounds[starts], bounds[ends]
