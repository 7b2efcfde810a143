"""Detect licenses with prioritized signature rules, using only built-in Spark functions.

Rules are prefiltered by keyword: a rule's regular expression runs only if the document contains all
of its keywords. A match contained in another match is then suppressed, such as "General Public
License" inside "Lesser General Public License". For identical or partially overlapping spans, the
earlier rule takes precedence. The whole scan is a single per-row expression and needs no shuffle.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import json
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_sort,
    coalesce,
    concat,
    exists,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    least,
    lit,
    nullifzero,
    regexp_extract,
    regexp_extract_all,
    signum,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    translate,
    when,
    zeroifnull,
)

from reelrank.llm.documents import bind, with_struct_fields
from reelrank.llm.license_rules import RULES, LicenseRule

# Java matches this character class several times faster than the equivalent negated class.
_WORD_PATTERN = r"[a-z0-9\x{80}-\x{10FFFF}]+"
_RULE_TABLE_SCHEMA = (
    "ARRAY<STRUCT<priority: INT, label: STRING, confidence: DOUBLE, "
    "keywords: ARRAY<STRING>, pattern: STRING>>"
)


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Add ``n_words``, ``matches``, ``detections``, ``licenses`` and ``license_score`` to each row.

    ``matches`` lists every rule match as (first_word, last_word, priority, label, confidence),
    where word positions are zero-based and the priority is the rule's index. ``detections`` holds
    the labeled matches left after overlap resolution, ``licenses`` their sorted distinct labels,
    and ``license_score`` their highest confidence. Null or empty text yields no words, no matches
    and a score of 0.
    """

    def scan_words(words: Column) -> Column:
        return bind(
            _find_matches(words, rules),
            lambda matches: summarize_matches(words, matches),
        )

    def summarize_matches(words: Column, matches: Column) -> Column:
        resolved = F.filter(
            _resolve_overlaps(matches), lambda match: match["label"].isNotNull()
        )
        return bind(
            resolved,
            lambda detections: struct(
                size(words).cast("long").alias("n_words"),
                matches.alias("matches"),
                detections.alias("detections"),
                sort_array(array_distinct(detections["label"])).alias("licenses"),
                zeroifnull(array_max(detections["confidence"])).alias("license_score"),
            ),
        )

    text = coalesce("text", lit(""))
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return with_struct_fields(
        docs, bind(regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0), scan_words)
    )


def _find_matches(words: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return all matches, sorted by start position, then descending length, then rule order."""
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})
    candidate_rules = bind(
        array_intersect(words, _nested_literal(keywords, "ARRAY<STRING>")),
        lambda doc_keywords: F.filter(
            _build_rule_table(rules),
            lambda rule: forall(
                rule["keywords"], lambda word: array_contains(doc_keywords, word)
            ),
        ),
    )

    def apply_rules(candidates: Column) -> Column:
        # Tag each word with its index (" mit:7 license:8") so positions can be parsed from a match.
        indexed_words = transform(
            words, lambda word, i: concat(lit(" "), word, lit(":"), i)
        )
        text = when(size(candidates) > 0, array_join(indexed_words, ""))
        return bind(
            text,
            lambda text: flatten(transform(candidates, lambda r: _apply_rule(r, text))),
        )

    def compare_matches(left: Column, right: Column) -> Column:
        return coalesce(
            nullifzero(signum(left["first_word"] - right["first_word"])),
            nullifzero(signum(right["last_word"] - left["last_word"])),
            signum(left["priority"] - right["priority"]),
        ).cast("int")

    return array_sort(bind(candidate_rules, apply_rules), compare_matches)


def _apply_rule(rule: Column, indexed_text: Column) -> Column:
    return transform(
        regexp_extract_all(indexed_text, rule["pattern"], 0),
        lambda match: struct(
            regexp_extract(match, r":(\d+)", 1).cast("long").alias("first_word"),
            substring_index(match, ":", -1).cast("long").alias("last_word"),
            *(
                rule[field].alias(field)
                for field in ("priority", "label", "confidence")
            ),
        ),
    )


def _resolve_overlaps(matches: Column) -> Column:
    """Resolve overlaps among sorted matches.

    After deduplicating by start position, overlapping matches are at most the longest match's
    length apart in the array. This keeps the cost linear, even for text full of license notices.
    """

    def is_first_at_position(match: Column, i: Column) -> Column:
        return ~match["first_word"].eqNullSafe(get(matches, i - 1)["first_word"])

    def contains(other: Column, match: Column) -> Column:
        starts_before = other["first_word"] < match["first_word"]
        return starts_before & (other["last_word"] >= match["last_word"])

    def takes_precedence(other: Column, match: Column) -> Column:
        start = greatest(other["first_word"], match["first_word"])
        end = least(other["last_word"], match["last_word"])
        return (start <= end) & (other["priority"] < match["priority"])

    return _drop_dominated_matches(
        _drop_dominated_matches(F.filter(matches, is_first_at_position), contains),
        takes_precedence,
    )


def _drop_dominated_matches(
    matches: Column, dominates: Callable[[Column, Column], Column]
) -> Column:
    """Drop each match for which a neighboring match satisfies ``dominates(other, match)``."""

    def filter_within_radius(candidates: Column, radius: Column) -> Column:
        def is_undominated(match: Column, i: Column) -> Column:
            neighbors = F.slice(
                candidates, greatest(i + 1 - radius, lit(1)), 2 * radius + 1
            )
            return ~exists(neighbors, lambda other: dominates(other, match))

        return F.filter(candidates, is_undominated)

    def filter_matches(candidates: Column) -> Column:
        spans = transform(
            candidates, lambda match: match["last_word"] - match["first_word"]
        )
        return bind(
            array_max(spans).cast("int"),
            lambda radius: filter_within_radius(candidates, radius),
        )

    return bind(matches, filter_matches)


def _build_rule_table(rules: Sequence[LicenseRule]) -> Column:
    rows = [
        {
            "priority": priority,
            "label": rule.label,
            "confidence": rule.confidence,
            "keywords": rule.keywords,
            "pattern": _signature_to_regex(rule.signature),
        }
        for priority, rule in enumerate(rules)
    ]
    return _nested_literal(rows, _RULE_TABLE_SCHEMA)


def _signature_to_regex(signature: str) -> str:
    return " (?:" + signature.replace(" ", r":\d+ ").replace("_", "[^ :]+") + r"):\d+"


def _nested_literal(value: list, ddl: str) -> Column:
    """Build a nested literal from JSON, which Spark parses once during query planning."""
    return from_json(lit(json.dumps(value)), ddl)
