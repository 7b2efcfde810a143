"""Tests for connected components and co-liked items on graphs that stress the algorithms."""

import random

import pytest

from reelrank.operators import co_likes
from reelrank.operators.components import rating_components
from reelrank.plans import ratings, serving_sql
from reelrank.plans.inputs import split_ratings
from reelrank.sizing import RowsPerTask
from tests.support import brute_force
from tests.support.tables import assert_rows_equal, on, run_sql


@on("medium", "awkward", "empty")
def test_training_graph_components_match_brute_force(spark, folder):
    expected = brute_force.find_connected_components(
        brute_force.load_split_rows(folder, "train")
    )
    assert_rows_equal(ratings.rating_graph_components(spark, folder), expected)


def test_long_chain_forms_one_component_regardless_of_id_order(spark):
    chains = [
        list(range(100)),
        random.Random(5).sample(range(200, 300), 100),
        [-7, 2**40],
        [500],
    ]
    rows = [
        (user, item, 3)
        for chain in chains
        for user, next_id in zip(chain, [*chain[1:], chain[-1]])
        for item in (user, next_id)
    ]
    rows += [(600, 601, 1), (601, 600, 1), (601, 600, 1)]
    df = spark.createDataFrame(rows, "user_id BIGINT, item_id BIGINT, rating INT")
    expected = brute_force.find_connected_components(rows)
    assert len(expected) == 6
    assert_rows_equal(rating_components(df), expected)


@pytest.mark.parametrize("band_width", [7, 64])
def test_co_likes_are_independent_of_band_width_and_salting(
    spark, awkward, monkeypatch, band_width
):
    monkeypatch.setattr(
        co_likes, "_BASKETS_PER_SALT", RowsPerTask(1, 3000 // band_width)
    )
    monkeypatch.setattr(co_likes, "_PAIRS_PER_STEP", 100)
    neighbours = co_likes.co_liked_items(
        split_ratings(spark, awkward).train, band_width=band_width
    )
    assert_rows_equal(neighbours, run_sql(awkward, serving_sql.CO_LIKED_MOVIES)[1])
