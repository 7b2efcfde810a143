"""Tests for license rules on sample notices, and for the scan against a Python reference."""

import random
import re

from reelrank.llm import queries
from reelrank.llm.license_rules import RULES, LicenseRule
from reelrank.llm.licenses import scan_licenses
from tests.llm import corpora
from tests.llm.corpora import documents
from tests.support.plans import get_physical_plan
from tests.support.tables import assert_rows_equal, collect_sorted_rows

LITERAL_PATTERN = r"[a-z0-9 ]+$"
NOTICES = {
    "Released under the MIT License.": "mit",
    "// SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2.0,mit",
    "SPDX-License-Identifier: MIT-0": "mit-0",
    "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0-or-later",
    'Licensed under the Apache License, Version 2.0 (the "License");': "apache-2.0",
    "under the GNU General Public License, version 3.": "gpl-3.0",
    "GNU Lesser General Public License as published by the Free Software Foundation;\n"
    " * either version 2.1 of the License, or (at your option) any later version": (
        "lgpl-2.1-or-later"
    ),
    "the GNU Affero General Public License": "agpl",
    "Dual: GPLv2 / LGPL-2.1": "gpl-2.0,lgpl-2.1",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc-4.0",
    "https://creativecommons.org/licenses/by-nc-sa/3.0/": "cc-by-nc-sa-3.0",
    "Creative Commons Attribution-ShareAlike License": "cc-by-sa",
    "Mozilla Public License, v. 2.0": "mpl-2.0",
    "a 3-clause BSD license": "bsd-3-clause",
    "Neither the name of Acme Ltd nor the names of its contributors may be used to endorse": (
        "bsd-3-clause"
    ),
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "© 2020. All Rights Reserved. Tous droits réservés.": "all-rights-reserved",
    "Все права защищены. WSZELKIE PRAWA ZASTRZEŻONE.": "all-rights-reserved",
    "13. Use with the GNU Affero General Public License.": "gpl-3.0",
    "APPENDIX: How to apply the Apache License to your work.": "apache-2.0",
    "Developed at SunSoft, a Sun Microsystems, Inc. business.": "sunpro",
    "which permits non-commercial re-use, distribution, and reproduction in any medium": "cc-by-nc",
    "Licensed under the CERN-OHL and the Ubuntu Font Licence.": "cern-ohl,ubuntu-font",
    "This code is not licensed under the GNU General Public License version 2.": "",
    "Er kam mit Lizenz. Submit license plates to an Apache helicopter.": "",
}


def tokenize(text):
    lowercased = text.encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def brute_force_scan(text, rules):
    """Run every rule and return all matches and those left after pairwise overlap resolution."""
    normalized = " " + " ".join(tokenize(text)) + " "
    sort_keys = sorted(
        (
            normalized.count(" ", 0, match.start()),
            -normalized.count(" ", 0, match.end()) + 1,
            priority,
        )
        for priority, rule in enumerate(rules)
        for match in re.finditer(
            f" (?:{rule.signature.replace('_', '[^ ]+')})(?= )", normalized
        )
    )
    matches = [
        (first, -negated_last, priority) for first, negated_last, priority in sort_keys
    ]
    outermost = [
        m for i, m in enumerate(matches) if all(o[1] < m[1] for o in matches[:i])
    ]
    suppressed = {
        m
        for m in outermost
        for o in outermost
        if o[0] <= m[1] and m[0] <= o[1] and o[2] < m[2]
    }
    return matches, [m for m in outermost if m not in suppressed and rules[m[2]].label]


def assert_scan_matches_brute_force(spark, texts, rules):
    for row in scan_licenses(documents(spark, enumerate(texts)), rules).collect():
        actual = tuple(
            [match[:3] for match in matches]
            for matches in (row.matches, row.detections)
        )
        assert actual == brute_force_scan(row.text, rules), row.text


def test_notices_get_their_most_specific_label(spark):
    scanned = scan_licenses(documents(spark, enumerate(NOTICES))).collect()
    assert {row.text: ",".join(row.licenses) for row in scanned} == NOTICES
    assert all((0 < row.license_score <= 1) == bool(row.licenses) for row in scanned)


def test_rule_count_and_prefilter_keywords():
    assert len({rule.signature for rule in RULES}) > 300
    assert all(rule.keywords for rule in RULES)
    assert LicenseRule(
        "x", "(a |b )?one( two)? licen[cs]e (c|d) _ threes? x", 1
    ).keywords == ["one", "x"]


def test_no_literal_signature_is_shadowed_by_another_rule(spark):
    literal_labels = {
        rule.signature: [rule.label]
        for rule in RULES
        if re.match(LITERAL_PATTERN, rule.signature)
    }
    assert len(literal_labels) > 100
    scanned = scan_licenses(documents(spark, enumerate(literal_labels)))
    assert (
        dict(collect_sorted_rows(scanned.select("text", "licenses"))) == literal_labels
    )


def test_keyword_prefilter_preserves_all_builtin_rule_matches(spark):
    rng = random.Random(0)
    tokens = " ".join(NOTICES).split()
    starts_per_text = (
        [rng.randrange(len(tokens)) for _ in range(5)] for _ in range(40)
    )
    texts = [
        " ".join(word for i in starts for word in tokens[i : i + 12])
        for starts in starts_per_text
    ]
    assert_scan_matches_brute_force(spark, [*texts, " ".join(tokens)], RULES)


def test_overlap_resolution_matches_brute_force(spark):
    signatures = [
        "b c",
        "a b",
        "a( _){1,4} c",
        "a b",
        "c( c)? a",
        "b",
        "a a a",
        "c _ b",
    ]
    rules = [
        LicenseRule(f"rule {i}" if i != 4 else None, s, 0.5)
        for i, s in enumerate(signatures)
    ]
    rng = random.Random(1)
    assert_scan_matches_brute_force(
        spark, [" ".join(rng.choices("abc", k=25)) for _ in range(80)], rules
    )


def test_license_report_counts_base_phrases_without_udfs_or_shuffle(spark, medium):
    phrases = {
        "mit": "mit license",
        "apache": "apache license",
        "gpl": "general public license",
    }
    expected = []
    for doc in corpora.read(medium, "documents").itertuples():
        tokens = tokenize(doc.text)
        label_by_position = {
            i: label
            for label, phrase in phrases.items()
            for i, word in enumerate(tokens)
            if phrase.startswith(word)
            and tokens[i : i + phrase.count(" ") + 1] == phrase.split()
        }
        position_range = min(label_by_position, default=None), max(
            label_by_position, default=None
        )
        labels = ",".join(sorted(set(label_by_position.values())))
        expected.append(
            (doc.doc_id, len(tokens), len(label_by_position), *position_range, labels)
        )

    result = queries.license_report(spark, medium)
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(result))
    assert_rows_equal(result.drop("labels", "score"), expected)
    labels = set(collect_sorted_rows(result.select("base_labels", "labels")))
    assert {("gpl", "gpl,gpl-3.0"), ("", "cc-by-nc-4.0"), ("", "")} <= labels


def test_only_non_alphanumeric_ascii_delimits_words(spark):
    code_points = [
        *range(0x100),
        0x2003,
        0x212A,
        0xD7FF,
        0xE000,
        0xFFFF,
        0x10000,
        0x10FFFF,
    ]
    rows = [(code_point, f"mit{chr(code_point)}license") for code_point in code_points]
    scanned = scan_licenses(documents(spark, rows))
    expected = [(code_point, len(tokenize(text))) for code_point, text in rows]
    assert_rows_equal(scanned.select("doc_id", "n_words"), expected)


def test_scans_long_text_of_repeated_notices(spark):
    docs = documents(spark, [(1, "The GNU Lesser General Public License. " * 20_000)])
    counts = scan_licenses(docs).selectExpr("n_words", "size(detections)", "licenses")
    assert collect_sorted_rows(counts) == [(120_000, 20_000, ["lgpl"])]


def test_handles_edge_case_rows_and_empty_input(odd, nothing):
    scanned = scan_licenses(odd)
    expected = [
        (doc_id, len(tokenize(text or "")), [], 0.0)
        for doc_id, text in corpora.EDGE_CASE_ROWS
    ]
    assert_rows_equal(
        scanned.select("doc_id", "n_words", "licenses", "license_score"), expected
    )
    corpora.assert_passed_through(scanned, "n_words", "matches", "licenses")
    assert collect_sorted_rows(scan_licenses(nothing)) == []
