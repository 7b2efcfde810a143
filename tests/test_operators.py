"""Unit tests for operators, using small inputs with hand-computed results."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit

from reelrank.functions.labels import split_label
from reelrank.functions.links import SiteUrls, search_link
from reelrank.operators import (
    catalog,
    evaluation,
    metadata,
    popularity,
    ratings,
    search,
    sessions,
)
from reelrank.operators.distributions import (
    score_density,
    score_histogram,
    count_users_by_score,
)
from reelrank.operators.ordering import number_rows
from reelrank.operators.recommendations import flatten_recs, select_top_unseen
from reelrank.sources.tables import SCHEMAS
from reelrank.workspace import summary_frame
from tests.support.tables import assert_rows_equal, collect_sorted_rows

EARLY, LATE = date(2005, 7, 1), date(2005, 12, 1)
POSTED_AT = datetime(2006, 1, 2, 23, 59)


@pytest.fixture
def table(spark):
    return lambda name, rows: summary_frame(spark, rows, SCHEMAS.get(name, name))


@pytest.fixture
def movies(table):
    rows = [
        (1, 2003, "Alpha"),
        (2, None, "Beta"),
        (3, 1999, "Good, Bad, Odd"),
        (4, 2001, "Café"),
        (5, 1966, "Echo"),
        (6, 1989, "Echo"),
        (7, 2002, "Saga - Part Two"),
    ]
    return catalog.with_labels(table("movies", rows))


@pytest.mark.parametrize(
    ("start", "expected"),
    [(date(2005, 6, 30), date(2005, 11, 15)), (date(2005, 12, 28), date(2005, 12, 31))],
)
def test_holdout_covers_quarter_of_date_range_in_whole_days(start, expected):
    assert ratings.split_day(start) == expected


def test_temporal_split_includes_split_day_in_earlier_period(table):
    rows = [(1, 2, date(2005, 11, 15), 3), (1, 4, date(2005, 11, 16), 4)]
    earliest = ratings.temporal_split(table("ratings", rows))
    latest = ratings.temporal_split(table("ratings", rows), train_on="latest")
    assert (
        collect_sorted_rows(earliest.train)
        == collect_sorted_rows(latest.holdout)
        == rows[:1]
    )
    assert (
        collect_sorted_rows(earliest.holdout)
        == collect_sorted_rows(latest.train)
        == rows[1:]
    )
    with pytest.raises(ValueError, match="train_on"):
        ratings.temporal_split(table("ratings", rows), train_on="middle")


def test_catalog_options_sort_by_year_descending_nulls_first(movies):
    assert [row[1] for row in collect_sorted_rows(catalog.catalog_options(movies))] == [
        2,
        1,
        7,
        4,
        3,
        6,
        5,
    ]


def test_item_lookup_matches_by_full_label_or_title(table, movies):
    labels = ["Echo - 1989", "Saga - Part Two - 2002", "echo - 1989"]
    labels_df = table("label STRING", [(label,) for label in labels])
    for match, item_ids in {"label": [6, 7, None], "title": [5, 7, None]}.items():
        assert_rows_equal(
            catalog.lookup_item_ids(labels_df, movies, match), zip(labels, item_ids)
        )
    assert [
        row[1]
        for row in collect_sorted_rows(catalog.flag_known_labels(labels_df, movies))
    ] == [True, True, False]


def test_split_label_requires_trailing_four_digit_year(table):
    cases = {
        "A - B - 2002": ("A - B", "2002"),
        "A - 1999 - 2002": ("A - 1999", "2002"),
        " - 1999": ("", "1999"),
        "A - 19999": ("A - 19999", None),
        "A - 1999\n": ("A - 1999\n", None),
    }
    labels_df = table("label STRING", [(label,) for label in cases])
    expected = [(label, *parts) for label, parts in cases.items()]
    assert_rows_equal(labels_df.select("label", *split_label(col("label"))), expected)


def test_search_links_are_form_encoded(spark):
    link = search_link(lit("Café & ~*_.-x - 2001"), SiteUrls(search="?q="))
    assert spark.range(1).select(link).first()[0] == "?q=Caf%C3%A9+%26+%7E*_.-x+2001"


def test_search_ignores_case_and_single_character_terms(table, movies):
    terms_df = table(
        "search_terms", enumerate(["EC", "e", "EC", "CAFÉ - 2001", "Café - 2x"])
    )
    assert collect_sorted_rows(
        search.search_catalog(movies, terms_df).drop("label")
    ) == [
        ("CAFÉ - 2001", 1, 4),
        ("EC", 1, 6),
        ("EC", 2, 5),
    ]


def test_popularity_breaks_ties_by_lowest_item_id(table):
    rows = [
        (1, 3, EARLY, item) for item in range(1, 26) for _ in range((item + 1) // 2)
    ]
    ratings_df = table("ratings", rows)
    assert collect_sorted_rows(popularity.most_popular(ratings_df, 2)) == [
        (1, 25, 13),
        (2, 23, 12),
    ]
    assert collect_sorted_rows(popularity.least_popular(ratings_df)) == [
        (1, 1, 1),
        (2, 2, 1),
    ]
    assert (
        collect_sorted_rows(popularity.least_popular(ratings_df.filter("item_id < 10")))
        == []
    )


def test_popular_unseen_handles_any_rating_history_length(table):
    ranks = range(1, 701)
    seen_ranks = {
        1: [],
        2: range(1, 128),
        3: range(1, 119),
        4: [rank for rank in ranks if rank % 60],
        5: range(3, 698),
        6: ranks,
        7: [*range(1, 125), *range(256, 384)],
    }
    recs_df = popularity.popular_unseen(
        table("user_id BIGINT", [(user,) for user in seen_ranks]),
        table("pop_rank BIGINT, item_id BIGINT", [(rank, -rank) for rank in ranks]),
        table(
            "user_id BIGINT, item_id BIGINT",
            [(u, -rank) for u in seen_ranks for rank in seen_ranks[u]],
        ),
    )
    expected = [
        (user, position, -rank)
        for user, seen in seen_ranks.items()
        for position, rank in enumerate(sorted(set(ranks) - set(seen))[:10], start=1)
    ]
    assert_rows_equal(recs_df, expected)


def test_metadata_lookup_returns_first_hit_with_matching_year(table):
    release_dates = {50: "1966-07-30", 60: "1989-06-23", 61: "1989-12-01"}
    hits = [
        ("Echo", rank, *hit, "t", None, None)
        for rank, hit in enumerate(release_dates.items())
    ]
    labels_df = table("label STRING", [("Echo - 1989",), ("Echo",), ("Echo - 2001",)])
    result_df = metadata.look_up_labels(
        labels_df, table("search_hits", hits * 2), SiteUrls(page="/")
    )
    assert collect_sorted_rows(result_df) == [
        ("Echo", "t", "", "", "/50"),
        ("Echo - 1989", "t", "", "", "/60"),
        ("Echo - 2001", "", "", "", ""),
    ]


def test_resolve_submissions_assigns_next_user_id_and_keeps_last_or_all_ratings(
    table, movies
):
    alpha = "Alpha - 2003"
    rows = [(1, alpha, 2.0), (2, "Beta", 4.9), (3, alpha, 5.0), (4, "Beta", None)]
    submissions_df = table("submissions", [(99, *row, POSTED_AT) for row in rows * 2])
    ratings_df = table("ratings", [(12, 4, LATE, 4)])
    latest_rows = [(99, 13, 1, 5, POSTED_AT.date()), (99, 13, 2, 4, POSTED_AT.date())]
    assert_rows_equal(
        sessions.resolve_submissions(submissions_df, movies, ratings_df), latest_rows
    )
    keep_all_df = sessions.resolve_submissions(
        submissions_df, movies, ratings_df, keep="all"
    )
    assert_rows_equal(keep_all_df, [*latest_rows, (99, 13, 1, 2, POSTED_AT.date())])


@pytest.mark.parametrize(
    ("in_use", "first"), [([], 1), ([5, 9], 10), ([5, 2**63 - 2], 3)]
)
def test_sessions_are_assigned_unused_user_ids(table, in_use, first):
    users_df = table("user_id BIGINT", [(user,) for user in in_use])
    assigned_df = sessions.assign_user_ids(
        table("session_id BIGINT", [(70,), (-4,), (70,)]), users_df
    )
    assert collect_sorted_rows(assigned_df) == [(-4, first), (70, first + 1)]


def test_normalize_ratings_truncates_toward_zero_without_overflow(table):
    submissions_df = table("rating DOUBLE", [(-1.5,), (4.96,), (1e300,)])
    normalized_df = sessions.normalize_ratings(submissions_df, rated_on=LATE).select(
        "rating", "rated_on"
    )
    assert collect_sorted_rows(normalized_df) == [
        (-1, LATE),
        (4, LATE),
        (2**31 - 1, LATE),
    ]


def test_select_top_unseen_ranks_by_score(table, movies):
    scores = {1: 4.75, 3: 3.0, 4: 4.5, 6: 4.0, 9: 5.0}
    recs_df = table("served_recs", [(13, *item_score) for item_score in scores.items()])
    seen_df = table("ratings", [(13, 5, LATE, 1)])
    shortlist_df = select_top_unseen(
        recs_df, seen_df, movies.select("item_id", "label"), 2
    )
    assert collect_sorted_rows(shortlist_df) == [
        (13, 1, 4, 4.5, "Café - 2001"),
        (13, 2, 6, 4.0, "Echo - 1989"),
    ]


def test_flatten_recs_preserves_array_order(spark):
    recs_df = spark.createDataFrame(
        [(1, [(7, 4.0), (3, 2.5)]), (2, []), (3, None)],
        "user_id BIGINT, recommendations ARRAY<STRUCT<item_id: BIGINT, score: DOUBLE>>",
    )
    assert collect_sorted_rows(flatten_recs(recs_df)) == [
        (1, 1, 7, 4.0),
        (1, 2, 3, 2.5),
    ]


def test_method_comparison_weights_users_equally(table):
    holdout = [
        (1, 1, 5),
        (1, 2, 2),
        (1, 3, 3),
        (2, 1, 1),
        (2, 2, 4),
        (3, 4, 5),
        (4, 2, 3),
        (5, 3, 5),
    ]
    rows = [
        (9, 1, EARLY, 1),
        (9, 1, EARLY, 2),
        *((user, r, LATE, item) for user, item, r in holdout),
    ]
    recs = [
        (1, 1, 4.0),
        (1, 2, 2.0),
        (1, 3, 2.5),
        (2, 1, 2.5),
        (2, 2, 3.0),
        (5, 3, 2.25),
    ]
    split = ratings.temporal_split(table("ratings", rows))
    scores_df = evaluation.evaluate_recs(split, table("served_recs", recs))

    assert [row[-1] for row in collect_sorted_rows(scores_df)] == [
        100,
        50,
        0,
        50,
        50,
        100,
    ]
    assert_rows_equal(
        evaluation.mean_good_pct(scores_df),
        [("model", 3, 50.0), ("popularity", 3, 200 / 3)],
    )
    bandwidths_df = (
        score_density(count_users_by_score(scores_df))
        .select("method", "bandwidth")
        .distinct()
    )
    assert_rows_equal(
        bandwidths_df, [("model", 40.137078), ("popularity", 23.173153)], tolerance=1e-7
    )


def make_score_tally(table, fractions):
    rows = [
        ("model", n_good, n_hits, 100 * n_good / n_hits) for n_good, n_hits in fractions
    ]
    return count_users_by_score(
        table("method STRING, n_good BIGINT, n_hits BIGINT, good_pct DOUBLE", rows)
    )


def test_histogram_assigns_edge_values_to_upper_bin(table):
    edge_counts_df = make_score_tally(table, [(25 + step, 75) for step in range(26)])
    assert [row[4] for row in collect_sorted_rows(score_histogram(edge_counts_df))] == [
        1
    ] * 24 + [2]


def test_identical_scores_fill_middle_bin_and_have_no_density_curve(table):
    score_counts_df = make_score_tally(table, [(1, 3), (2, 6)])
    densities, edges = np.histogram([100 / 3] * 2, bins=25, density=True)
    assert_rows_equal(
        score_histogram(score_counts_df).select("bin_lo", "bin_hi", "density"),
        zip(edges.tolist(), edges[1:].tolist(), densities.tolist()),
    )
    assert collect_sorted_rows(score_density(score_counts_df)) == []


def test_row_numbers_are_contiguous_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(5000).select((col("id") * 7919 % 5000).alias("value"))
    numbered_df = number_rows(df, [desc("value")], "place")
    assert_rows_equal(numbered_df, [(value, 5000 - value) for value in range(5000)])
