"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import metric_join, queries, queries_sql, voronoi
from reelrank.llm.metric_join import BlockCapacity, similarity_join_by_region
from reelrank.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from reelrank.llm.shingles import assign_regions
from reelrank.workspace import materialize, summary_frame
from tests.llm import corpora
from tests.llm.corpora import documents, generate_text, words
from tests.support.tables import assert_rows_equal, collect_sorted_rows

SETS_SCHEMA = "region BIGINT, set_id BIGINT, copies BIGINT, guest ARRAY<BIGINT>, shingles ARRAY<BIGINT>"


def find_similar_pairs(sets, threshold_percent):
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]


def find_connected_components(n_nodes, pairs):
    roots = list(range(n_nodes))
    for pair in pairs:
        low, high = sorted(roots[node] for node in pair)
        roots = [low if root == high else root for root in roots]
    return roots


def make_overlapping_sets(seed, n_sets):
    """Generate random integer intervals so that similar pairs chain across every cell boundary."""
    rng = random.Random(seed)
    starts = [rng.randrange(n_sets * 2) for _ in range(n_sets)]
    return [set(range(start, start + rng.randint(18, 24))) for start in starts]


def pack_sets(sets):
    return voronoi.Sets.of(
        pa.chunked_array([pa.array(map(sorted, sets), pa.list_(pa.int64()))])
    )


@settings(max_examples=60, deadline=None, database=None)
@given(st.integers(0, 2**32), st.integers(1, 150), st.sampled_from([50, 80, 90, 100]))
def test_recursive_partitioning_finds_each_similar_pair_once(
    seed, n_sets, threshold_percent
):
    sets = make_overlapping_sets(seed, n_sets)
    pair_batches = list(
        voronoi.links(pack_sets(sets), pack_sets([[]] * n_sets), threshold_percent)
    )
    left, right = np.sort(np.concatenate(pair_batches, axis=1), axis=0)
    expected = find_similar_pairs(sets, threshold_percent)
    assert sorted(zip(left, right)) == expected
    assert voronoi.find_component_roots(
        n_sets, left, right
    ).tolist() == find_connected_components(n_sets, expected)


def test_partitioning_replicates_boundary_sets_but_prunes_most_comparisons():
    assignment = voronoi.place(
        pack_sets(make_overlapping_sets(1, 60)), np.arange(60), 16, 90
    )
    assert (assignment.cells.sum(axis=1) > 1).any()
    assert (assignment.cells.sum(axis=0) ** 2).sum() < 60**2 / 2


def test_oversized_regions_are_split_or_tiled_with_exact_results(spark, monkeypatch):
    rng = random.Random(0)
    base = set(range(1000, 1100))
    cluster = [
        base - set(rng.sample(sorted(base), rng.choice([1, 2, 3, 14])))
        for _ in range(70)
    ]
    sets = make_overlapping_sets(2, 60) + cluster
    split_calls = []
    original_cells = metric_join._cells
    monkeypatch.setattr(
        metric_join, "_cells", lambda df: split_calls.append(df) or original_cells(df)
    )

    rows = [(0, i, 1 + i % 3, [], sorted(members)) for i, members in enumerate(sets)]
    actual = collect_sorted_rows(
        similarity_join_by_region(
            summary_frame(spark, rows, SETS_SCHEMA), 80, BlockCapacity(sets=25)
        )
    )
    pairs = find_similar_pairs(sets, 80)
    expected_degrees, actual_degrees = np.zeros((2, len(sets)), int)
    for left, right in pairs:
        expected_degrees[[left, right]] += rows[right][2], rows[left][2]
    for set_id, _, n_links in actual:
        actual_degrees[set_id] += n_links
    assert split_calls
    assert actual_degrees.tolist() == expected_degrees.tolist()
    assert find_connected_components(
        len(sets), [row[:2] for row in actual]
    ) == find_connected_components(len(sets), pairs)


@pytest.mark.parametrize("marks", [[], [7]])
def test_dense_cluster_of_primary_or_replica_sets_needs_no_tiling(
    spark, monkeypatch, marks
):
    tiles, original_tiles = [], metric_join._tiles
    monkeypatch.setattr(
        metric_join, "_tiles", lambda df: tiles.append(original_tiles(df)) or tiles[-1]
    )
    rows = [(0, i, 1, marks, [*range(60), 1000 + i]) for i in range(3000)]
    actual = collect_sorted_rows(
        similarity_join_by_region(summary_frame(spark, rows, SETS_SCHEMA), 80)
    )
    assert actual == ([] if marks else [(i, 0, 2999) for i in range(3000)])
    assert [df.count() for df in tiles] == [0]


def test_long_chain_is_partitioned_into_small_regions_without_losing_pairs(spark):
    rows = [(0, i, 1, [], list(range(i, i + 30))) for i in range(400)]
    sets = summary_frame(spark, rows, SETS_SCHEMA).drop("region", "guest")
    partitioned = materialize(
        sets.join(assign_regions(sets, 80, most_sets=100), "set_id")
    )
    assert (
        max(
            row[1] for row in collect_sorted_rows(partitioned.groupBy("region").count())
        )
        < 40
    )

    degrees = (
        similarity_join_by_region(partitioned, 80).groupBy("set_id").sum("n_links")
    )
    assert collect_sorted_rows(degrees) == [
        (i, min(i, 3) + min(399 - i, 3)) for i in range(400)
    ]


def test_near_duplicate_components_matches_sql(spark, medium, executed_plans):
    columns, expected = corpora.run_sql(medium, queries_sql.NEAR_DUPLICATE_COMPONENTS)
    result = queries.near_duplicate_components(spark, medium)
    assert result.columns == columns
    assert_rows_equal(result, expected)


def test_groups_match_brute_force_for_borderline_edits_and_shared_passages(spark):
    rng = random.Random(0)
    base = words("base", 104)
    common = words("common", 60)
    texts = [
        base[:84],
        base[:83],
        base[:68],
        base[:67],
        [],
        [],
        ["hi"],
        ["HI"],
        ["hi", "hi"],
    ]
    texts += [["same"] * 5, ["same"] * 50, ["É"], ["é"]]
    for _ in range(60):
        edit_positions = rng.sample(range(104), rng.randrange(4))
        edited = ["x" if i in edit_positions else word for i, word in enumerate(base)]
        texts += [edited, common + words(rng.random(), rng.randrange(20))]

    def build_shingles(tokens):
        lowercased = [word.encode().lower() for word in tokens]
        return {
            tuple(lowercased[i : i + 5])
            for i in range(max(len(lowercased) - 4, bool(lowercased)))
        }

    sets = [build_shingles(tokens) for tokens in texts]
    pairs = find_similar_pairs(sets, 80)
    expected = [
        (i, len(sets[i]), root, sum(i in pair for pair in pairs), i == root)
        for i, root in enumerate(find_connected_components(len(sets), pairs))
    ]
    docs = documents(spark, [(i, " ".join(tokens)) for i, tokens in enumerate(texts)])
    assert_rows_equal(
        find_near_duplicate_groups(docs, capacity=BlockCapacity(sets=30)).drop(
            "text_key"
        ),
        expected,
    )


def test_drops_only_duplicates_from_edge_case_rows(odd):
    deduplicated = drop_near_duplicates(odd)
    assert deduplicated.columns == odd.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "text"),
        set(corpora.EDGE_CASE_ROWS) - {(None, generate_text(1))},
    )


def test_handles_empty_input_and_rejects_invalid_threshold(nothing):
    assert collect_sorted_rows(drop_near_duplicates(nothing)) == []
    with pytest.raises(ValueError, match="percent"):
        find_near_duplicate_groups(nothing, percent=0)
