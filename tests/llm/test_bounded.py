"""Test bounded selections against a full sort."""

import pytest
from pyspark.sql.functions import col

from reelrank.llm.bounded import sample_labels, take_smallest
from tests.support.tables import collect_sorted_rows


@pytest.mark.parametrize("most_rows", [1, 130, 5000])
def test_take_smallest_matches_full_sort(spark, most_rows):
    df = spark.range(2000).selectExpr("1 + id % 97 AS key", "id")
    smallest = take_smallest(df, col("key"), most_rows, "id").collect()
    assert smallest == collect_sorted_rows(df)[:most_rows]


def test_sample_labels_merges_by_id_and_respects_limit(odd_labels):
    merged = collect_sorted_rows(sample_labels(odd_labels, "toxic", 100))
    assert merged == [(1, 0), (2, 1), (6, 0), (9, 0.5), (404, 1)]
    assert (
        len(
            set(collect_sorted_rows(sample_labels(odd_labels, "toxic", 2)))
            & set(merged)
        )
        == 2
    )
