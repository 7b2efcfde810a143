"""Identify languages by words first, backing off to character n-grams (HeLI; Jauhiainen et al.).

An in-vocabulary word is scored by its log relative frequency in each language. Any other word is
scored by the mean over its known n-grams, using the longest n-gram length with a match. A language
that lacks a known word or n-gram gets a floor score. The predicted language is the one with the
highest total over all words.

Words are lowercased runs of letters and combining marks, padded with spaces to extract n-grams.

The model stores all words and n-grams of its corpus in DataFrames. The most frequent features are
broadcast, and for most texts they suffice to prove that the rest cannot change the prediction.
Ambiguous texts have their unresolved words joined against the full tables.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    left,
    lit,
    log1p,
    map_from_entries,
    monotonically_increasing_id,
    regexp_extract_all,
    rint,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from reelrank.llm.arrays import (
    run_start_mask,
    lists,
    counts_to_offsets,
    counts_to_parent_indices,
    ranges,
    make_struct_array,
)
from reelrank.llm.bounded import take_smallest
from reelrank.llm.documents import (
    Batches,
    unique_column_name,
    map_texts,
    iter_chunks,
    make_text_udf,
    with_struct_fields,
)
from reelrank.llm.words import TokenizedTexts, hash_slices, hash_strings, split_letters
from reelrank.sizing import broadcast_if_small, never_broadcast
from reelrank.workspace import materialize

UNDETERMINED = "und"
# Longer runs of letters, as in scripts without spaces, are scored by their n-grams only.
_MAX_WORD_LENGTH = 40
# Smoothing term added to every relative frequency. It is independent of corpus size, so the maximum
# weight of a rare word and the fraction of texts that such words leave ambiguous are too.
_FREQUENCY_FLOOR = 1e-7
# A text is ambiguous unless its worst-case confidence is within this tolerance of 1.
_TOLERANCE = 1e-9
_EVIDENCE_SCHEMA = (
    "has_letter BOOLEAN, n_words BIGINT, totals ARRAY<DOUBLE>, open_words ARRAY<STRING>"
)


@dataclass(frozen=True)
class FrequencyTable:
    """Lookup table from a word or n-gram to its per-language gain (log frequency above the floor)."""

    hashes: pd.Index
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def add_to(
        self,
        totals: np.ndarray,
        text_idx: np.ndarray,
        feature_idx: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Add each feature's weighted gains to its text's per-language ``totals``, in place."""
        counts = self.offsets[feature_idx + 1] - self.offsets[feature_idx]
        entries = ranges(self.offsets[feature_idx], counts)
        parent_idx = counts_to_parent_indices(counts)
        flat_idx = text_idx[parent_idx] * totals.shape[1] + self.languages[entries]
        sums = np.bincount(
            flat_idx, self.gains[entries] * weights[parent_idx], totals.size
        )
        totals += sums.reshape(totals.shape)


@dataclass(frozen=True)
class BroadcastFeatures:
    """The features broadcast to every task. No omitted feature has a gain above ``rare_gain``."""

    languages: list[str]
    words: FrequencyTable
    grams: FrequencyTable
    longest_gram: int
    rare_gain: float

    def weigh(self, texts: pa.Array) -> pa.Array:
        """Score each text per language. An ambiguous text's totals exclude its ``open_words``."""
        words = split_letters(texts)
        text_idx = words.owners
        feature_idx = self.words.hashes.get_indexer(words.hashes)
        common_idx = np.flatnonzero(feature_idx >= 0)
        rare_idx = np.flatnonzero(feature_idx < 0)
        common_totals = np.zeros((len(texts), len(self.languages)))
        self.words.add_to(
            common_totals,
            text_idx[common_idx],
            feature_idx[common_idx],
            np.ones(len(common_idx)),
        )
        totals = common_totals.copy()
        self._back_off(totals, words, rare_idx)

        # Worst case: rare words add nothing to the top language and the maximum to all others.
        max_error = self.rare_gain * np.bincount(
            text_idx[rare_idx], minlength=len(texts)
        )
        top_idx = np.arange(len(texts)), totals.argmax(axis=1)
        upper_bounds = totals + max_error[:, None]
        upper_bounds[top_idx] = -np.inf
        min_margin = np.sqrt(words.counts) * math.log(len(self.languages) / _TOLERANCE)
        is_ambiguous = (max_error > 0) & (
            common_totals[top_idx] - upper_bounds.max(axis=1) < min_margin
        )

        totals[is_ambiguous] = common_totals[is_ambiguous]
        unresolved_idx = rare_idx[is_ambiguous[text_idx[rare_idx]]]
        unresolved_words = _words_to_strings(words).take(unresolved_idx)
        return make_struct_array(
            has_letter=pc.match_substring_regex(texts, r"\p{L}"),
            n_words=words.counts,
            totals=lists(
                np.arange(len(texts) + 1) * len(self.languages), totals.ravel()
            ),
            open_words=lists(
                np.searchsorted(unresolved_idx, words.offsets), unresolved_words
            ),
        )

    def _back_off(
        self, totals: np.ndarray, words: TokenizedTexts, rare_idx: np.ndarray
    ) -> None:
        char_offsets = np.flatnonzero(words.folded & 0xC0 != 0x80)
        starts = np.searchsorted(char_offsets, words.starts[rare_idx]) - 1
        ends = np.searchsorted(char_offsets, words.ends[rare_idx]) + 1
        text_idx = words.owners[rare_idx]
        for length in range(self.longest_gram, 0, -1):
            counts = np.maximum(ends - starts - length + 1, 0)
            ngram_starts = ranges(starts, counts)
            word_idx = counts_to_parent_indices(counts)
            hashes = hash_slices(
                words.folded,
                char_offsets[ngram_starts],
                char_offsets[ngram_starts + length],
            )
            feature_idx = self.grams.hashes.get_indexer(hashes)
            feature_idx, word_idx = (
                feature_idx[feature_idx >= 0],
                word_idx[feature_idx >= 0],
            )
            n_found = np.bincount(word_idx, minlength=len(text_idx))
            self.grams.add_to(
                totals, text_idx[word_idx], feature_idx, 1 / n_found[word_idx]
            )
            starts = starts[n_found == 0]
            ends = ends[n_found == 0]
            text_idx = text_idx[n_found == 0]


@dataclass(frozen=True)
class LanguageModel:
    """Full word and n-gram tables (feature, lang, gain), plus their most frequent features."""

    words: DataFrame
    grams: DataFrame
    common: BroadcastFeatures


def fit_language_model(
    docs: DataFrame, max_ngram_length: int = 4, max_entries: int = 200_000
) -> LanguageModel:
    """Fit a model on unpruned word and n-gram counts from all documents that have a ``lang``.

    At most ``max_entries`` rows of each table are broadcast. This controls how many texts need a
    join; it does not affect predictions and changes scores by at most 1e-9. Input rows are not
    deduplicated. If there are no labelled words, the model predicts ``und`` for every text.
    """
    labelled_docs = docs.select("lang", "text")
    word_counts = materialize(
        map_texts(labelled_docs, _count_words, "lang STRING, feature STRING, n BIGINT")
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
    )
    ngram_counts = materialize(
        _explode_ngrams(word_counts, max_ngram_length)
        .groupBy("lang", "length", "feature")
        .agg(F.sum("n").alias("n"))
    )
    languages = sorted(
        name for (name,) in ngram_counts.select("lang").distinct().collect()
    )
    languages = languages or [UNDETERMINED]
    words = _compute_gains(word_counts, ["lang"])
    ngrams = _compute_gains(ngram_counts, ["lang", "length"])
    common_words, rare_word_gain = _collect_top_features(words, languages, max_entries)
    common_ngrams, rare_ngram_gain = _collect_top_features(
        ngrams, languages, max_entries
    )
    rare_gain = max(rare_word_gain, rare_ngram_gain)
    common = BroadcastFeatures(
        languages, common_words, common_ngrams, max_ngram_length, rare_gain
    )
    return LanguageModel(words, ngrams, common)


def identify_language(
    docs: DataFrame, model: LanguageModel, keep_text: bool = True
) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (a confidence from 0 to 1) to every row.

    Texts that are null or have no letters get ``und`` with score 0. Ties, such as for a script not
    seen in training, break alphabetically by language. Only ambiguous rows are shuffled.
    With ``keep_text=False``, ``text`` is dropped from the result and is read once instead of twice.
    """
    evidence_col = unique_column_name(docs, "evidence")
    score_udf = make_text_udf(model.common.weigh, _EVIDENCE_SCHEMA)
    scored = docs.select("*", explode(array(score_udf("text"))).alias(evidence_col))
    if not keep_text:
        scored = materialize(scored.drop("text"))
    if model.common.rare_gain > 0:
        is_ambiguous = size(col(evidence_col)["open_words"]) > 0
        scored = scored.where(~is_ambiguous).union(
            _add_unresolved_word_scores(scored.where(is_ambiguous), model)
        )
    return with_struct_fields(
        scored, _predict_language(col(evidence_col), model.common.languages)
    ).drop(evidence_col)


def _predict_language(evidence: Column, languages: list[str]) -> Column:
    # Round so that ties do not depend on floating-point summation order.
    rounded = transform(evidence["totals"], lambda total: rint(total / _TOLERANCE))
    top_language = lit(languages)[
        array_position(rounded, array_max(rounded)).cast("int") - 1
    ]
    # Words are far from independent, so use sqrt(n_words) as the softmax temperature.
    max_total = array_max(evidence["totals"])
    temperature = sqrt(greatest(evidence["n_words"], lit(1)))
    sum_exp = aggregate(
        evidence["totals"],
        lit(0.0),
        lambda acc, x: acc + exp((x - max_total) / temperature),
    )
    language = when(evidence["has_letter"], top_language).otherwise(UNDETERMINED)
    score = when(language == UNDETERMINED, 0.0).otherwise(1 / sum_exp)
    return struct(language.alias("lang_pred"), score.alias("lang_score"))


def _add_unresolved_word_scores(scored: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``open_words`` scores to the last column's totals. Preserves column order, not names."""
    passthrough_cols = [f"column_{i}" for i in range(len(scored.columns) - 1)]
    with_row_id = scored.toDF(*passthrough_cols, "evidence").withColumn(
        "row", monotonically_increasing_id()
    )
    docs = materialize(with_row_id)
    occurrences = docs.select("row", explode("evidence.open_words").alias("feature"))
    occurrences = occurrences.withColumn("word", xxhash64("feature"))
    extra_gains = (
        occurrences.join(
            broadcast_if_small(_score_words(occurrences.drop("row").distinct(), model)),
            "word",
        )
        .groupBy("row", "lang")
        .agg(F.sum("gain").alias("gain"))
        .groupBy("row")
        .agg(map_from_entries(collect_list(struct("lang", "gain"))).alias("added"))
    )
    totals = zip_with(
        "evidence.totals",
        lit(model.common.languages),
        lambda total, language: total + zeroifnull(try_element_at("added", language)),
    )
    updated_evidence = col("evidence").withField("totals", totals)
    return docs.join(never_broadcast(extra_gains), "row", "left").select(
        *passthrough_cols, updated_evidence
    )


def _score_words(words: DataFrame, model: LanguageModel) -> DataFrame:
    """Score distinct ``words`` (word, feature) with the full model, returning (word, lang, gain)."""
    words = materialize(words)
    word_gains = model.words.select(xxhash64("feature").alias("word"), "lang", "gain")
    known_gains = materialize(
        word_gains.join(broadcast_if_small(words.select("word")), "word", "left_semi")
    )
    oov_words = words.join(never_broadcast(known_gains), "word", "left_anti")

    # A known n-gram counts once towards a word's mean, however many languages contain it.
    is_first_lang = col("lang") == F.min("lang").over(Window.partitionBy("feature"))
    word_window = Window.partitionBy("word")
    backoff_gains = (
        _explode_ngrams(oov_words, model.common.longest_gram)
        .join(
            broadcast_if_small(model.grams.withColumn("counted", is_first_lang)),
            "feature",
        )
        .groupBy("word", "length", "lang")
        .agg(F.sum("gain").alias("gain"), count_if("counted").alias("n"))
        .withColumn("longest", F.max("length").over(word_window))
        .where(col("length") == col("longest"))
        .select("word", "lang", col("gain") / F.sum("n").over(word_window))
    )
    return known_gains.union(backoff_gains)


def _words_to_strings(words: TokenizedTexts) -> pa.Array:
    offsets = counts_to_offsets(words.ends - words.starts).astype(np.int32)
    word_bytes = words.folded.tobytes().translate(None, b" ")
    return pa.StringArray.from_buffers(
        len(words.ends), *map(pa.py_buffer, (offsets, word_bytes))
    )


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in iter_chunks(texts):
                words, counts = (
                    _words_to_strings(split_letters(texts[chunk]))
                    .value_counts()
                    .flatten()
                )
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(counts)),
                        "feature": words,
                        "n": counts,
                    }
                )


def _explode_ngrams(words: DataFrame, max_length: int) -> DataFrame:
    """Explode each word into one row per n-gram, with the n-gram as ``feature`` and its ``length``."""
    padded = concat(lit(" "), "feature", lit(" "))
    longest_ngrams = regexp_extract_all(padded, lit(f"(?=(.{{1,{max_length}}}))."))
    return (
        words.withColumn("feature", explode(longest_ngrams))
        .withColumn("length", explode(sequence(lit(1), F.length("feature"))))
        .withColumn("feature", left("feature", "length"))
        .where(col("feature") != " ")
    )


def _compute_gains(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return (feature, lang, gain), where gain is the per-group log frequency above the floor."""
    totals = broadcast_if_small(
        counts.groupBy(*group_cols).agg(F.sum("n").alias("total"))
    )
    gain = log1p(col("n") / col("total") / _FREQUENCY_FLOOR)
    return (
        counts.where(F.length("feature") <= _MAX_WORD_LENGTH)
        .join(totals, group_cols)
        .select("feature", "lang", gain.alias("gain"))
    )


def _collect_top_features(
    gains: DataFrame, languages: list[str], max_rows: int
) -> tuple[FrequencyTable, float]:
    """Return the top features with all their languages, and the highest omitted gain (0 if none)."""
    top_gains = take_smallest(gains, exp(-col("gain")), max_rows + 1, "feature", "lang")
    max_gains = broadcast(top_gains.groupBy("feature").agg(F.max("gain").alias("peak")))
    sorted_gains = gains.join(max_gains, "feature").orderBy(desc("peak"), "feature")
    entries = sorted_gains.limit(max_rows + 1).toArrow()
    rare_gain = 0.0
    if len(entries) > max_rows:
        rare_gain = entries["peak"][-1].as_py()
        entries = entries.filter(
            pc.not_equal(entries["feature"], entries["feature"][-1])
        )
    return _build_frequency_table(entries, languages), rare_gain


def _build_frequency_table(entries: pa.Table, languages: list[str]) -> FrequencyTable:
    hashes = hash_strings(entries["feature"].combine_chunks())
    order = np.argsort(hashes)
    starts = np.flatnonzero(run_start_mask(hashes[order]))
    return FrequencyTable(
        hashes=pd.Index(hashes[order[starts]]),
        offsets=np.append(starts, len(order)),
        languages=pc.index_in(entries["lang"], pa.array(languages)).to_numpy()[order],
        gains=entries["gain"].to_numpy()[order],
    )
