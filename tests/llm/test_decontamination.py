"""Test suffix arrays against brute force, and decontamination against SQL and known overlaps."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelrank.llm import queries, queries_sql
from reelrank.llm.decontamination import (
    find_contamination,
    get_longest_matches,
    remove_contaminated,
)
from reelrank.llm.suffix_array import SEPARATOR_ID, SuffixArray
from reelrank.workspace import summary_frame
from tests.llm import corpora
from tests.llm.corpora import BENCHMARK_SCHEMA, documents, generate_text, words
from tests.support.plans import assert_distributed, get_physical_plan
from tests.support.tables import assert_rows_equal, collect_sorted_rows

hypothesis_settings = settings(max_examples=200, deadline=None, database=None)
SEQUENCES = st.lists(
    st.sampled_from([SEPARATOR_ID, 1, 1, 1, 1, 2, 2, 9]), max_size=40
).map(lambda tokens: [SEPARATOR_ID, *tokens, SEPARATOR_ID])


@hypothesis_settings
@given(SEQUENCES)
def test_suffixes_are_sorted_up_to_next_separator(sequence):
    order = SuffixArray.build(np.array(sequence)).order.tolist()
    suffixes = [
        sequence[start : sequence.index(SEPARATOR_ID, start)] for start in order
    ]
    assert sorted(order) == [
        i for i, token in enumerate(sequence) if token != SEPARATOR_ID
    ]
    assert suffixes == sorted(suffixes)


@hypothesis_settings
@given(SEQUENCES, SEQUENCES, st.integers(1, 5))
def test_maximal_matches_agree_with_brute_force(text, query, min_len):
    def match_length(i, j):
        return (
            1 + match_length(i + 1, j + 1) if text[i] == query[j] != SEPARATOR_ID else 0
        )

    expected = [
        (i, j, match_length(i, j))
        for i in range(1, len(text))
        for j in range(1, len(query))
        if match_length(i, j) >= min_len and not match_length(i - 1, j - 1)
    ]
    starts = np.array(
        [i for i in range(len(query)) if SEPARATOR_ID not in query[i : i + min_len]],
        int,
    )
    index = SuffixArray.build(np.array(text))
    matches = index.maximal_matches(
        np.array(query), starts, np.full(len(starts), min_len)
    )
    assert list(zip(*matches)) == expected


def test_contamination_query_matches_sql_without_shuffle(spark, medium):
    columns, expected = corpora.run_sql(medium, queries_sql.BENCHMARK_CONTAMINATION)
    result = queries.benchmark_contamination(spark, medium)
    assert result.columns == columns
    assert_distributed(result)
    assert "Exchange" not in get_physical_plan(result)
    assert any(row[2] for row in expected)
    assert_rows_equal(result, expected)


BENCHMARK_ITEM = words("item", 30)


@pytest.fixture(scope="module")
def benchmark_items(spark):
    long_items = [
        (7, " ".join(BENCHMARK_ITEM)),
        (7, " ".join(BENCHMARK_ITEM)),
        (10, " ".join(BENCHMARK_ITEM[15:])),
    ]
    short_items = [
        (3, "Short, item!"),
        (None, "no id here"),
        (4, None),
        (5, ""),
        (6, "?"),
    ]
    return summary_frame(spark, long_items + short_items, BENCHMARK_SCHEMA)


@pytest.mark.parametrize(("shard_bytes", "block_bytes"), [(1 << 20, 1 << 20), (1, 150)])
def test_locates_matches_regardless_of_shard_and_block_size(
    spark, benchmark_items, shard_bytes, block_bytes
):
    texts = [
        "one two " + "--".join(BENCHMARK_ITEM[4:27]).upper() + " three",
        " ".join(BENCHMARK_ITEM[:9]),
        " ".join(BENCHMARK_ITEM[9:18]),
        "a short item, and a SHORT\nitem",
        "short",
        "with no id here",
    ]
    docs = documents(
        spark, [*enumerate(texts), (None, "short item"), (None, "short item")]
    )
    result = find_contamination(
        docs.coalesce(1), benchmark_items, 10, shard_bytes, block_bytes
    )
    actual = [
        (row.doc_id, row.matches, row.n_hit, row.longest_match, row.item_ids)
        for row in result.orderBy("doc_id").collect()
    ]
    assert actual == [
        *[(None, [(0, 2, 3, 0)], 2, 2, [3])] * 2,
        (0, [(2, 23, 7, 4), (13, 12, 10, 0)], 23, 23, [7, 10]),
        (1, [], 0, 0, []),
        (2, [], 0, 0, []),
        (3, [(1, 2, 3, 0), (5, 2, 3, 0)], 4, 2, [3]),
        (4, [], 0, 0, []),
        (5, [(1, 3, None, 0)], 3, 3, []),
    ]
    expected_longest = [
        (None, 3, 5, 1, 0),
        (3, 2, None, 0, 0),
        (7, 23, 0, 2, 4),
        (10, 12, 0, 13, 0),
    ]
    assert collect_sorted_rows(get_longest_matches(result)) == expected_longest


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_removes_only_contaminated_edge_case_rows(spark, odd, block_bytes):
    item_texts = [
        corpora.LONG_TEXT[-200:],
        generate_text("another text"),
        generate_text("no id"),
        generate_text(9),
    ]
    items = summary_frame(spark, enumerate(item_texts), BENCHMARK_SCHEMA)
    clean_docs = remove_contaminated(odd, items, block_bytes=block_bytes)
    expected = [
        row
        for row in corpora.EDGE_CASE_ROWS
        if not (row[1] or "").endswith(tuple(item_texts))
    ]
    assert len(expected) == len(corpora.EDGE_CASE_ROWS) - 5
    assert clean_docs.columns == odd.columns
    assert_rows_equal(clean_docs.select("doc_id", "text"), expected)


def test_handles_empty_documents_or_benchmark(spark, odd, nothing, benchmark_items):
    assert collect_sorted_rows(remove_contaminated(nothing, benchmark_items)) == []
    assert (
        remove_contaminated(odd, summary_frame(spark, [], BENCHMARK_SCHEMA)).count()
        == odd.count()
    )
