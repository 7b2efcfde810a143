"""Tests for sentence-span deduplication against a Python reference and on injected duplicates."""

import re
from collections import Counter

import pyarrow as pa

from reelrank.llm import queries
from reelrank.llm.span_dedup import SpanConfig, remove_repeated_spans
from reelrank.llm.words import hash_strings
from tests.llm import corpora
from tests.llm.corpora import documents, generate_text, words
from tests.support.plans import assert_distributed
from tests.support.tables import assert_rows_equal, collect_sorted_rows

SENTENCE_END_PATTERN = r"""[.!?…।॥؟۔።]["'”“’‘»«)\]}*_~`#$%&]{0,4}(?=\s)"""
SENTENCE_PATTERN = re.compile(
    rf"(?=\S)[^\r\n]*?(?:{SENTENCE_END_PATTERN}|(?=[\r\n])|\Z)\s*", re.ASCII
)


def split_sentences(text, config):
    for sentence in SENTENCE_PATTERN.findall(text):
        raw_tokens = re.findall(r"\S+\s*", sentence, re.ASCII)
        start = 0
        if len(raw_tokens) > config.run_on_words:
            hashes = hash_strings(pa.array(sentence.encode().lower().split())).tolist()
            for i in range(3, len(raw_tokens) - 3):
                if hashes[i] < min(hashes[i - 3 : i] + hashes[i + 1 : i + 4]):
                    yield "".join(raw_tokens[start:i])
                    start = i
        yield "".join(raw_tokens[start:])


def find_candidate_spans(word_counts, config):
    """Yield the (start, end) sentence ranges eligible under config, given words per sentence."""

    def meets_min_length(start, end):
        return (
            end - start >= config.sentences
            and sum(word_counts[start:end]) >= config.min_words
        )

    for start in range(len(word_counts)):
        for end in range(
            start + 1, min(len(word_counts), start + config.min_words + 3) + 1
        ):
            if meets_min_length(start, end):
                if not (
                    meets_min_length(start + 1, end)
                    and meets_min_length(start, end - 1)
                ):
                    yield start, end
            elif sum(word_counts[start:end]) >= config.long_words:
                yield start, end


def brute_force_deduplicate(rows, config):
    seen = set()
    for doc_id, text in sorted(rows):
        sentences = list(split_sentences(text, config))
        tokenized, removed = [
            sentence.encode().lower().split() for sentence in sentences
        ], set()
        for start, end in find_candidate_spans(
            [len(sentence) for sentence in tokenized], config
        ):
            span = tuple(word for sentence in tokenized[start:end] for word in sentence)
            if span in seen:
                removed.update(range(start, end))
            seen.add(span)
        indent = text[: len(text) - len("".join(sentences))]
        yield doc_id, indent + "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed
        )


def test_deduplicated_passages_matches_brute_force(spark, small):
    rows = list(
        corpora.read(small, "documents")[["doc_id", "text"]].itertuples(index=False)
    )
    expected = [
        (doc_id, deduplicated, len(text) - len(deduplicated))
        for (doc_id, deduplicated), (_, text) in zip(
            brute_force_deduplicate(rows, SpanConfig()), sorted(rows)
        )
    ]
    result = queries.deduplicated_passages(spark, small)
    assert_distributed(result)
    assert 10 < sum(row[2] > 0 for row in expected) < 60
    assert_rows_equal(result.drop("n_passages_removed"), expected)


def test_removes_only_later_occurrences_of_a_passage(spark):
    passage = generate_text("passage", 56)
    run_on = " ".join(words("run-on", 60)) + "."
    short_lines = "\n".join(words("menu", 30))
    cjk_punctuated = "。".join(" ".join(words(seed, 8)) for seed in "wxyz") + "。"
    cases = [
        (f"Café. {passage} Yes. No. Thanks.", None),
        (f"Été là. {passage.upper()}\nÜbrig 😀", "Été là. Übrig 😀"),
        (f"{generate_text(2)} Yes. No. Thanks.", None),
        (f"{run_on} Between. {run_on} End.", f"{run_on} Between. End."),
        (f"{short_lines}\nfirst", None),
        (f"second\n{short_lines}", "second\n"),
        (passage.replace(" ", "  "), ""),
        (cjk_punctuated, None),
        (f"前。{cjk_punctuated}後", "前。後"),
    ]
    docs = documents(spark, [(i, text) for i, (text, _) in enumerate(cases)][::-1])
    expected = [
        (i, text if deduplicated is None else deduplicated)
        for i, (text, deduplicated) in enumerate(cases)
    ]
    assert_rows_equal(remove_repeated_spans(docs).select("doc_id", "text"), expected)


def test_sentence_splitting_handles_quotes_markup_and_non_latin_punctuation(spark):
    rows, expected = [], []
    for i, terminator in enumerate([".”", "!»", '.")', ".**", "…", "।", "؟"]):
        passage = generate_text(terminator, 32).replace(".", terminator)
        first_row = (2 * i, f"One{terminator} {passage} Two")
        rows += [first_row, (2 * i + 1, f"Three{terminator} {passage} Four")]
        expected += [first_row, (2 * i + 1, f"Three{terminator} Four")]
    assert_rows_equal(
        remove_repeated_spans(documents(spark, rows)).select("doc_id", "text"), expected
    )


def test_deduplicates_unpunctuated_passage_and_preserves_surrounding_text(spark):
    def make_segments(doc_id):
        word_counts = {
            f"before {doc_id}": 5 + doc_id % 17,
            f"shared {doc_id // 2}": 60,
            f"after {doc_id}": 30,
        }
        return [" ".join(words(seed, n)) for seed, n in word_counts.items()]

    docs = documents(
        spark, [(doc_id, " ".join(make_segments(doc_id))) for doc_id in range(100)]
    )
    for doc_id, text in collect_sorted_rows(
        remove_repeated_spans(docs).select("doc_id", "text")
    ):
        prefix, passage, suffix = make_segments(doc_id)
        assert text.startswith(prefix) and text.endswith(suffix)
        remaining_words = text[len(prefix) : -len(suffix)].split()
        assert (
            len(remaining_words) < 30
            if doc_id % 2
            else remaining_words == passage.split()
        )


def test_frequent_passage_is_kept_exactly_once(spark):
    passage = generate_text("everywhere", 56)
    rows = [
        (i, f"{generate_text(i, 24)} {passage if i % 3 == 1 else ''}")
        for i in range(600)
    ]
    result = remove_repeated_spans(documents(spark, rows)).collect()
    assert [row.doc_id for row in result if passage in row.text] == [1]
    assert Counter(row.n_chars_removed for row in result) == {0: 401, len(passage): 199}


def test_removes_only_duplicate_text_from_edge_case_rows(odd):
    result = remove_repeated_spans(odd)
    expected = [
        (None, "") if row == (None, generate_text(1)) else row
        for row in corpora.EDGE_CASE_ROWS
    ]
    assert_rows_equal(result.select("doc_id", "text"), expected)
    corpora.assert_passed_through(result, "removed")


def test_handles_empty_input(nothing):
    assert collect_sorted_rows(remove_repeated_spans(nothing)) == []
