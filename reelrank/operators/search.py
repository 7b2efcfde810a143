"""Autocomplete: case-insensitive substring search over option labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    col,
    contains,
    count,
    count_distinct,
    explode,
    greatest,
    left,
    lit,
    lower,
    min_by,
    octet_length,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    trim,
    when,
)

from reelrank.operators.catalog import flag_known_labels, option_order
from reelrank.sizing import never_broadcast, repartition_across_cores
from reelrank.workspace import materialize

MIN_TERM_LENGTH = 2

# Labels are indexed by all their character n-grams of these lengths.
_NGRAM_LENGTHS = [MIN_TERM_LENGTH, 4, 8]
MAX_INDEX_BYTES = 256 << 20
_INDEX_ROW_BYTES = 100
_OPTIONS_PER_SALT = 256


def match_terms(
    terms: DataFrame, options: DataFrame, max_index_bytes: int = MAX_INDEX_BYTES
) -> DataFrame:
    """Join each row of ``terms`` (assumed distinct) to options whose label contains its ``term``.

    A label that contains a term also contains all of its n-grams, so an equi-join on one n-gram
    generates candidates, which are then filtered by a full substring match. The n-gram index is
    broadcast if it fits in ``max_index_bytes``. Otherwise each term is joined on its rarest
    n-gram, and frequent n-grams are salted to avoid skew.
    """
    options = materialize(options)
    index = (
        repartition_across_cores(options, "item_id")
        .withColumn("_label", lower("label"))
        .withColumn("_size", explode(lit(_NGRAM_LENGTHS)))
        .withColumn("_gram", explode(_extract_ngrams("_label")))
        .drop("_size")
    )
    valid_lengths = (
        when(F.length("_term") >= length, length) for length in _NGRAM_LENGTHS
    )
    probes = (
        terms.filter(F.length("term") >= MIN_TERM_LENGTH)
        .withColumn("_term", lower("term"))
        .withColumn("_size", greatest(*valid_lengths))
    )

    n_rows = len(_NGRAM_LENGTHS) * F.length("label").cast("long")
    estimated_bytes = F.sum(n_rows * (_INDEX_ROW_BYTES + 3 * octet_length("label")))
    if (options.agg(estimated_bytes).first()[0] or 0) <= max_index_bytes:
        prefix_probes = repartition_across_cores(probes, "term").withColumn(
            "_gram", left("_term", "_size")
        )
        candidates = prefix_probes.join(broadcast(index), "_gram")
    else:
        candidates = _join_by_rarest_ngram(probes, materialize(index))
    return candidates.filter(contains("_label", "_term")).select(
        *terms.columns, *options.columns
    )


def _extract_ngrams(text_col: str) -> Column:
    """Return the distinct n-grams of length ``_size``, or null if the text is shorter."""
    n_grams = F.length(text_col) - col("_size") + 1
    starts = when(n_grams > 0, sequence(lit(1), n_grams))
    return array_distinct(
        transform(starts, lambda pos: substring(text_col, pos, col("_size")))
    )


def _join_by_rarest_ngram(probes: DataFrame, index: DataFrame) -> DataFrame:
    counts = materialize(index.groupBy("_gram").agg(count("*").alias("_n_options")))
    n_salts = ceil(col("_n_options") / _OPTIONS_PER_SALT)
    probes = probes.withColumn("_key", sha2("_term", 256))
    rarest_ngrams = (
        probes.select("_key", explode(_extract_ngrams("_term")).alias("_gram"))
        .join(counts, "_gram")
        .groupBy("_key")
        .agg(F.min(struct("_n_options", "_gram")).alias("_rarest"))
        .select("_key", "_rarest.*")
    )
    salt_values = explode(sequence(lit(0), n_salts - 1))
    salted_probes = probes.join(rarest_ngrams, "_key").withColumn("_salt", salt_values)
    salted_index = index.join(counts, "_gram").withColumn(
        "_salt", pmod(F.hash("item_id"), n_salts)
    )
    return salted_probes.join(never_broadcast(salted_index), ["_gram", "_salt"])


def search_catalog(options: DataFrame, terms: DataFrame) -> DataFrame:
    """Return all matching options for each distinct term, numbered in option list order.

    Terms are deduplicated first, so no window partition is larger than the option list.
    """
    matches = match_terms(terms.select("term").distinct(), options)
    match_no = row_number().over(Window.partitionBy("term").orderBy(option_order()))
    return matches.select("term", match_no.alias("match_no"), "item_id", "label")


def unknown_labels(submissions: DataFrame, options: DataFrame) -> DataFrame:
    """Return submitted labels not in ``options``, with counts and an autocomplete suggestion."""
    submitted = submissions.filter(col("label").isNotNull()).select(
        "label", "session_id", "seq"
    )
    unmatched = materialize(
        flag_known_labels(submitted, options)
        .filter(~col("is_known"))
        .groupBy("label")
        .agg(
            count_distinct("session_id", "seq").alias("n_posts"),
            count_distinct("session_id").alias("n_sessions"),
        )
    )
    terms = unmatched.select(col("label").alias("typed"), trim("label").alias("term"))
    suggestions = (
        match_terms(terms, options)
        .groupBy(col("typed").alias("label"))
        .agg(
            count("*").alias("n_matches"),
            min_by("item_id", option_order()).alias("suggested_item"),
        )
    )
    return unmatched.join(suggestions, "label", "left").fillna(0, ["n_matches"])
