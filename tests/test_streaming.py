"""Tests for streaming jobs: failure recovery, out-of-order events, fold-in and retraining."""

from collections import defaultdict
from datetime import date, datetime
from functools import partial

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from reelrank import filesystem
from reelrank.model.als import fit_als
from reelrank.operators.catalog import with_labels
from reelrank.plans import catalog_sql, streams, streams_sql
from reelrank.plans.inputs import labelled_movies
from reelrank.sources.stored import StoredTable
from reelrank.sources.tables import SCHEMAS, read_table
from reelrank.streaming import ratings, sessions
from reelrank.streaming.inbox import backfill, read_inbox
from reelrank.streaming.job import StreamJob
from reelrank.workspace import summary_frame
from tests.support import brute_force
from tests.support.plans import assert_scan_filtered_by
from tests.support.tables import assert_rows_equal, collect_sorted_rows, run_sql


@pytest.fixture
def stop_twice(monkeypatch):
    """Fail the second micro-batch just before and just after its commit, restarting each time."""
    failures = []
    touch = filesystem.touch
    add = StoredTable.add
    catch_up = StreamJob.catch_up

    def fail_once(failure_point):
        if failure_point not in failures:
            failures.append(failure_point)
            raise InterruptedError(failure_point)

    def failing_touch(spark, path):
        if "/table/additions/v0000000001-" in path:
            fs, marker_path = filesystem.resolve_path(spark, path)
            fs.delete(marker_path, False)
            fail_once("before")
        touch(spark, path)

    def failing_add(self, rows, batch_id=None):
        add(self, rows, batch_id)
        if batch_id == 1 and "/table/" in self._additions.path:
            fail_once("after")

    def catch_up_with_retry(self, _=None):
        n_failures = len(failures)
        try:
            catch_up(self, state_partitions=3)
        except StreamingQueryException:
            assert len(failures) > n_failures
            catch_up_with_retry(self)

    monkeypatch.setattr(filesystem, "touch", failing_touch)
    monkeypatch.setattr(StoredTable, "add", failing_add)
    monkeypatch.setattr(StreamJob, "catch_up", catch_up_with_retry)
    yield
    assert failures == ["before", "after"]


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_rating_block_files,
        streams.stream_daily_rating_stats,
        streams.stream_weekly_most_popular,
        streams.stream_good_pct,
        streams.stream_session_ratings,
        streams.stream_metadata_misses,
    ],
)
def test_output_is_exactly_once_across_restarts(spark, awkward, stop_twice, query):
    reference_sql = getattr(streams_sql, query.__name__.upper())
    assert_rows_equal(query(spark, awkward), run_sql(awkward, reference_sql)[1])


def expected_vectors(data_dir):
    rating_rows, _ = brute_force.load_fold_in_inputs(data_dir)
    vectors = brute_force.solve_ridge_vectors(
        rating_rows, brute_force.load_prior_vectors(data_dir, "item")
    )
    return [
        (
            session,
            sum(row[0] == session for row in rating_rows),
            vector.tolist(),
            np.linalg.norm(vector),
        )
        for session, vector in vectors.items()
    ]


def test_session_vectors_match_fold_in_of_final_ratings(spark, medium):
    assert_rows_equal(
        streams.stream_session_vectors(spark, medium), expected_vectors(medium)
    )


def test_session_vectors_are_correct_after_restarts(spark, awkward, stop_twice):
    assert_rows_equal(
        streams.stream_session_vectors(spark, awkward), expected_vectors(awkward)
    )


def test_each_session_gets_one_list_of_unrated_movies_with_metadata(
    spark, awkward, stop_twice
):
    rated_pairs = {
        row[:2] for row in run_sql(awkward, streams_sql.STREAM_SESSION_RATINGS)[1]
    }
    metadata = {
        row[0]: row[1:] for row in run_sql(awkward, catalog_sql.DESCRIBED_MOVIES)[1]
    }
    rows = collect_sorted_rows(streams.stream_retrain_recommendations(spark, awkward))

    recs_by_session = defaultdict(list)
    for _, session, rank, item, score, *metadata_fields, page_url in rows:
        assert (session, item) not in rated_pairs
        assert tuple(metadata_fields) == metadata[item] and page_url
        recs_by_session[session].append((rank, score))
    assert {row[0] for row in rows} == {0, 1, 2}
    assert set(recs_by_session) == {session for session, _ in rated_pairs}
    for ranks, scores in (zip(*recs) for recs in recs_by_session.values()):
        assert list(ranks) == list(range(1, 11))
        assert list(scores) == sorted(scores, reverse=True)


def deliver(spark, job, inbox, table_name, rows):
    summary_frame(spark, rows, SCHEMAS[table_name]).write.parquet(
        f"{inbox}/{job.table.version() + 1}"
    )
    job.catch_up(state_partitions=1)


def test_each_batch_matches_full_refit_on_complete_session_histories(spark, tmp_path):
    train_date = date(2005, 8, 1)
    holdout_date = date(2005, 12, 1)
    submitted_at = datetime(2006, 1, 3)
    train = [
        (user, 1 + user * item % 5, train_date, item)
        for user in range(20)
        for item in range(14)
    ]
    movies = [(item, None, str(item)) for item in (*range(14), 99)]
    ratings_df, catalog_df, metadata_df = (
        summary_frame(spark, rows, SCHEMAS[name])
        for name, rows in {
            "ratings": [*train, (50, 5, holdout_date, 99)],
            "movies": movies,
            "metadata_cache": [
                (item, title, "Text", "", "", "") for item, _, title in movies
            ],
        }.items()
    )
    inbox = str(tmp_path / "inbox")
    stream_df = read_inbox(spark, inbox, SCHEMAS["submissions"])
    job = sessions.retrained_recommendations(
        stream_df,
        str(tmp_path / "job"),
        ratings_df,
        with_labels(catalog_df),
        metadata_df,
    )

    # Session 1 spans both batches. Session 2 only rates a movie missing from the training split.
    history, expected = [], []
    for batch_no, batch in enumerate([[(1, 3, 5)], [(1, 4, 1), (2, 99, 5)]]):
        rows = [
            (session, item, str(item), float(rating), submitted_at)
            for session, item, rating in batch
        ]
        deliver(spark, job, inbox, "submissions", rows)
        history += batch
        session_ratings = [
            (50 + session, rating, train_date, item)
            for session, item, rating in history
        ]
        model = fit_als(
            summary_frame(spark, train + session_ratings, SCHEMAS["ratings"])
        )
        users, items = (
            brute_force.as_vectors(collect_sorted_rows(df))
            for df in (model.users, model.items)
        )
        session_vectors = {session: users[50 + session] for session, _, _ in batch}
        recs = brute_force.recommend_top_k(
            session_vectors, items, 10, {row[:2] for row in history}
        )
        expected += [
            (batch_no, session, rank, score) for session, rank, _, score in recs
        ]
    assert_rows_equal(
        job.table.read().select("batch_no", "session_id", "rec_rank", "score"), expected
    )
    assert all(score != 0 for *_, score in expected)


def test_small_batch_filters_scans_by_its_user_and_session_ids(
    spark, small, tmp_path, executed_plans, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    recs_df, items_df = (
        read_table(spark, small, name) for name in ("served_recs", "prior_item_factors")
    )
    movies_df = labelled_movies(spark, small)
    served_rec = recs_df.first()
    movie = movies_df.join(items_df, "item_id").first()

    def run_and_get_plan(table_name, make_job, rows):
        inbox = f"{tmp_path}/{table_name}/inbox"
        job = make_job(
            read_inbox(spark, inbox, SCHEMAS[table_name]),
            f"{tmp_path}/{table_name}/job",
        )
        for row in rows:
            deliver(spark, job, inbox, table_name, [row])
        assert job.table.read().count() == 1
        return executed_plans[-1]

    rating = (served_rec.user_id, 5, date(2005, 12, 1), served_rec.item_id)
    plan = run_and_get_plan(
        "ratings", partial(ratings.running_good_pct, recs=recs_df), [rating] * 2
    )
    assert_scan_filtered_by(plan, "/job/recs/", "user_id")
    assert_scan_filtered_by(plan, "/job/table/", "user_id")
    assert "SortMergeJoin" not in plan

    submissions = [(1, seq, movie.label, 4.0, datetime(2006, 1, 3)) for seq in (1, 2)]
    make_vector_job = partial(sessions.taste_vectors, catalog=movies_df, items=items_df)
    assert_scan_filtered_by(
        run_and_get_plan("submissions", make_vector_job, submissions),
        "/job/ratings/",
        "session_id",
    )


def test_items_can_reenter_weekly_top_n(spark, awkward):
    make_job = partial(ratings.weekly_most_popular, n=2)
    result_df = backfill(
        read_table(spark, awkward, "ratings"), make_job, n_deliveries=5
    )
    _, reference_rows = run_sql(awkward, streams_sql.STREAM_WEEKLY_MOST_POPULAR)
    assert_rows_equal(result_df, [row for row in reference_rows if row[1] <= 2])


def test_running_job_applies_updates_and_ignores_stale_submission(
    spark, awkward, tmp_path
):
    inbox = str(tmp_path / "inbox")
    stream_df = read_inbox(spark, inbox, SCHEMAS["submissions"])
    job = sessions.current_ratings(
        stream_df, str(tmp_path / "job"), labelled_movies(spark, awkward)
    )
    query = job.start(state_partitions=2)
    try:
        for seq, rating, expected in [
            (5, 2.0, (5, 2)),
            (9, 4.5, (9, 4)),
            (7, 1.0, (9, 4)),
        ]:
            submission = (1, seq, "Beta", rating, datetime(2006, 1, 3))
            staging_path = str(tmp_path / f"waiting-{seq}")
            summary_frame(spark, [submission], SCHEMAS["submissions"]).write.parquet(
                staging_path
            )
            filesystem.move(spark, staging_path, f"{inbox}/{seq}")
            query.processAllAvailable()
            assert collect_sorted_rows(job.table.read()) == [
                (1, 2, *expected, date(2006, 1, 3))
            ]
        assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    finally:
        query.stop()
