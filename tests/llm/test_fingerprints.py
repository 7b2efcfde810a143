"""Test closed syncmers against their definition, and alignment on known shared passages."""

from collections import defaultdict

import numpy as np
import pytest

from reelrank.llm.fingerprints import (
    SyncmerConfig,
    explode_anchors,
    fingerprint_documents,
    hash_substrings,
)
from reelrank.workspace import summary_frame
from tests.llm import corpora
from tests.llm.corpora import documents, generate_text
from tests.support.tables import collect_sorted_rows


def closed_syncmers(text, k, s):
    for start in range(len(text) - k + 1):
        kmer = np.array(
            [ord(character) for character in text[start : start + k]], np.uint32
        )
        smer_hashes = hash_substrings(kmer, s)
        if smer_hashes.min() in (smer_hashes[0], smer_hashes[-1]):
            yield start


@pytest.mark.parametrize(("k", "s"), [(32, 8), (7, 3), (2, 1)])
def test_anchors_are_context_independent_closed_syncmers(spark, k, s):
    shared = generate_text("shared", 40)
    texts = [
        shared,
        f"é😀 {shared} {generate_text(1)}",
        "a" * 80,
        "ab" * 50,
        generate_text(2, 200),
    ]
    fingerprinted = fingerprint_documents(
        documents(spark, enumerate(texts)).coalesce(1), SyncmerConfig(k, s)
    )
    positions_by_doc = defaultdict(list)
    anchor_kmers = set()
    for doc_id, position, anchor in collect_sorted_rows(explode_anchors(fingerprinted)):
        positions_by_doc[doc_id].append(position)
        anchor_kmers.add((anchor, texts[doc_id][position : position + k]))

    assert positions_by_doc == {
        i: list(closed_syncmers(text, k, s)) for i, text in enumerate(texts)
    }
    assert all(
        np.diff(positions).max() <= k - s for positions in positions_by_doc.values()
    )
    assert (
        len(anchor_kmers)
        == len(dict(anchor_kmers))
        == len({kmer for _, kmer in anchor_kmers})
    )


def test_alignment_measures_similarity_and_locates_moved_passages(spark):
    first, second, other = (generate_text(seed, 300) for seed in "abc")
    pairs = [
        (first, first),
        (first + second, first + other),
        (first + second, second + first),
        (first, other),
        (first * 3, first),
        ("tiny", "tiny"),
        ("tiny", "tidy"),
        (None, ""),
        (None, first),
    ]
    syncmers = SyncmerConfig()
    texts = summary_frame(spark, pairs, "one STRING, other STRING").coalesce(1)
    aligned = syncmers.align(syncmers.fingerprint("one"), syncmers.fingerprint("other"))
    results = [row[0] for row in texts.select(aligned).collect()]
    similarities = [result.likeness for result in results]
    assert similarities == pytest.approx([1, 0.5, 1, 0, 0.5, 1, 0, 1, 0], abs=0.04)

    offsets = [passage.other_start - passage.start for passage in results[2].passages]
    assert offsets == [len(second), -len(first)]
    for (left, right), result in zip(pairs, results):
        for start, other_start, length in result.passages:
            assert (
                left[start : start + length]
                == right[other_start : other_start + length]
            )
            assert length > 1500


def test_edge_case_fingerprints_match_only_for_identical_texts(odd, nothing):
    fingerprinted = fingerprint_documents(odd)
    pairs = {
        (text or "", fp)
        for text, fp in collect_sorted_rows(fingerprinted.select("text", "fingerprint"))
    }
    assert len(pairs) == len(dict(pairs)) == len({fp for _, fp in pairs})
    assert dict(pairs)[""] == ""
    corpora.assert_passed_through(fingerprinted, "fingerprint")
    assert collect_sorted_rows(explode_anchors(fingerprint_documents(nothing))) == []


def test_rejects_config_whose_anchor_gaps_exceed_one_byte():
    with pytest.raises(ValueError, match="255"):
        SyncmerConfig(k=300, s=8)
