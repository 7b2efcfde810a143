"""Tests for stateful jobs: idempotency, failure recovery, and CLI entry points."""

from datetime import date

import pytest

from reelrank import cli
from reelrank.jobs import batch_run, deliveries, release
from reelrank.jobs.form import serve_form
from reelrank.jobs.start_up import RAW, start_up
from reelrank.operators.metadata import deduplicate_cache
from reelrank.plans import evaluation_sql, ingest_sql, serving, training
from reelrank.plans.common_sql import LOOKUP_RESULTS, POSTS
from reelrank.plans.ingest import restore_data_folder
from reelrank.plans.inputs import (
    complete_ratings,
    labelled_movies,
    prior_model,
    rated_movies,
    split_ratings,
)
from reelrank.sources.metadata_files import append_metadata, open_cache, read_metadata
from reelrank.sources.tables import SCHEMAS, read_table
from reelrank.workspace import summary_frame
from tests.support.plans import assert_scan_filtered_by
from tests.support.tables import (
    assert_rows_equal,
    number_lines,
    collect_sorted_rows,
    run_sql,
)


@pytest.mark.parametrize(
    ("open_table", "deliver", "initial", "lines"),
    [
        (
            deliveries.open_ratings,
            deliveries.deliver_ratings,
            complete_ratings,
            "rating_csv_lines",
        ),
        (
            deliveries.open_catalog,
            deliveries.deliver_catalog,
            lambda *args: read_table(*args, "movies"),
            "catalog_lines",
        ),
    ],
)
def test_delivery_upsert_is_idempotent(
    spark, awkward, tmp_path, open_table, deliver, initial, lines
):
    first, second = (
        deliver(
            open_table(str(tmp_path), initial(spark, awkward)),
            read_table(spark, awkward, lines),
        )
        for _ in range(2)
    )
    assert collect_sorted_rows(first.drop("outcome")) == collect_sorted_rows(
        second.drop("outcome")
    )
    assert {row[-1] for row in collect_sorted_rows(first)} == {
        "inserted",
        "updated",
        "kept",
    }
    assert "inserted" not in {row[-1] for row in collect_sorted_rows(second)}


def test_small_upsert_reads_and_writes_only_affected_keys(
    spark, small, tmp_path, executed_plans, configure
):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    table = deliveries.open_ratings(str(tmp_path), complete_ratings(spark, small))
    lines = number_lines(
        "late.csv", ["header", "-5,4,2006-01-01,-6", "-7,1,2006-01-01,-6"]
    )
    deliveries.deliver_ratings(
        table, summary_frame(spark, lines, SCHEMAS["rating_csv_lines"])
    )

    assert len(list(tmp_path.glob("snapshots/v*"))) == 1
    assert spark.read.parquet(f"{tmp_path}/additions/v*").count() == 2
    assert_scan_filtered_by(executed_plans[-1], "/snapshots/", "user_id")


def test_form_looks_up_each_submitted_option_once_and_exports_cache(
    spark, awkward, tmp_path
):
    before = read_table(spark, awkward, "metadata_cache")
    cache = open_cache(spark, str(tmp_path / "cache"), before)
    export_path = f"{tmp_path}/cache.csv"
    submissions, hits = (
        read_table(spark, awkward, name) for name in ("submissions", "search_hits")
    )
    options = rated_movies(spark, awkward)
    first, second = (
        serve_form(submissions, options, cache, hits, export_path) for _ in range(2)
    )

    assert collect_sorted_rows(first.drop("origin")) == collect_sorted_rows(
        second.drop("origin")
    )
    assert set(collect_sorted_rows(second.select("origin"))) == {("cache",), (None,)}
    lookup_labels_sql = f"WITH {LOOKUP_RESULTS} SELECT label FROM answers SEMI JOIN submissions USING (label)"
    assert_rows_equal(
        cache.read().exceptAll(before).select("label"),
        run_sql(awkward, lookup_labels_sql)[1],
    )
    assert (
        cache.read().count() > before.count()
        and before.exceptAll(cache.read()).isEmpty()
    )
    assert collect_sorted_rows(
        read_metadata(spark, export_path)
    ) == collect_sorted_rows(deduplicate_cache(cache.read()))


def test_worse_or_interrupted_retraining_keeps_live_model(
    spark, small, tmp_path, monkeypatch
):
    split = split_ratings(spark, small)
    movies = read_table(spark, small, "movies")

    def run_release(train):
        candidate_split = split._replace(train=train)
        return release.release_model(
            candidate_split, movies, str(tmp_path), prior_model(spark, small)
        )

    first = run_release(split.train)
    second = run_release(split.train.withColumn("rating", 6 - split.train["rating"]))
    assert [result.decision().live_model for result in (first, second)] == [
        "retrained",
        "saved",
    ]
    assert collect_sorted_rows(second.model().vectors()) == collect_sorted_rows(
        first.model().vectors()
    )

    def interrupt(*_, **__):
        raise InterruptedError

    monkeypatch.setattr(release, "fit_als", lambda _: first.model())
    monkeypatch.setattr(release, "recommend_for_users", interrupt)
    with pytest.raises(InterruptedError):
        run_release(split.train)
    assert release.get_latest_release(spark, str(tmp_path)) == second
    assert collect_sorted_rows(second.lists()) == collect_sorted_rows(first.lists())


def test_every_flat_line_is_valid_or_quarantined(spark, awkward, tmp_path):
    lines = read_table(spark, awkward, "rating_csv_lines")
    valid, rejected = deliveries.quarantine_lines(lines, str(tmp_path))
    assert_rows_equal(valid, run_sql(awkward, ingest_sql.LOAD_FLAT_RATINGS)[1])
    assert valid.count() + rejected.count() == lines.where("line_no > 1").count()
    assert len(list(tmp_path.glob("*/verdict=*"))) == 2


def test_lookup_results_are_appended_once_after_existing_rows(spark, awkward, tmp_path):
    before = read_table(spark, awkward, "metadata_cache")
    lookup_results = summary_frame(
        spark,
        [
            ("New - 2000", "t", "o", "p", "u"),
            ("Missed", "", "", "", ""),
            ("NULL", "t", "", "", ""),
        ],
        "label STRING, tagline STRING, overview STRING, poster_url STRING, page_url STRING",
    )
    for _ in range(2):
        cache = open_cache(spark, str(tmp_path), before)
        append_metadata(lookup_results, cache)
        after = collect_sorted_rows(cache.read())
        assert after[:-2] == collect_sorted_rows(before)
        assert {row[1] for row in after[-2:]} == {"New - 2000", "Missed"}


def compute_popularity_baseline(folder, ratings_sql):
    means_sql = f"WITH ratings AS ({ratings_sql}) FROM ({evaluation_sql.MEAN_GOOD_PCT})"
    return run_sql(folder, f"{means_sql} WHERE method = 'popularity'")[1][0]


def test_model_trained_on_raw_files_beats_popularity_baseline(spark, medium):
    model, popularity = collect_sorted_rows(
        training.raw_files_to_validation(spark, medium)
    )
    assert popularity == pytest.approx(
        compute_popularity_baseline(medium, ingest_sql.INGEST_RATING_BLOCKS)
    )
    assert model[2] > popularity[2]


def test_resumed_application_matches_uninterrupted_run(
    spark, awkward, tmp_path, monkeypatch
):
    data_folder = restore_data_folder(spark, awkward, RAW)
    cache = open_cache(
        spark, str(tmp_path / "cache"), read_table(spark, awkward, "metadata_cache")
    )
    submissions = read_table(spark, awkward, "submissions")
    hits = read_table(spark, awkward, "search_hits")

    def interrupt(*_):
        raise InterruptedError

    def run_with_failing_steps(*steps):
        with monkeypatch.context() as patch:
            for step in steps:
                patch.setattr(f"reelrank.{step}", interrupt)
            return batch_run.run_application(
                spark,
                data_folder,
                str(tmp_path / "run"),
                submissions,
                cache,
                hits,
                catalog=labelled_movies(spark, awkward),
            )

    with pytest.raises(InterruptedError):
        run_with_failing_steps("jobs.recommend.SessionModel.show")
    cached_rows = collect_sorted_rows(cache.read())
    resumed = run_with_failing_steps(
        "sources.rating_files.read_rating_blocks", "jobs.batch_run.fit_als"
    )
    assert collect_sorted_rows(cache.read()) == cached_rows
    assert len(cached_rows) > read_table(spark, awkward, "metadata_cache").count()

    means = [row[2] for row in collect_sorted_rows(resumed.report.read("means"))]
    recommendations = collect_sorted_rows(resumed.recommendations)
    uninterrupted = serving.raw_files_to_recommendations(spark, awkward)
    assert len(recommendations) > 100
    assert_rows_equal(uninterrupted, [(*row, *means) for row in recommendations])


def test_demo_mode_recommends_movies_from_flat_files_with_metadata(spark, awkward):
    recommendations = serving.demo_files_to_recommendations(spark, awkward).toPandas()
    rated_items = {row[-1] for row in run_sql(awkward, ingest_sql.LOAD_FLAT_RATINGS)[1]}
    assert set(recommendations.item_id) <= rated_items
    assert set(recommendations.groupby("session_id").size()) == {10}
    assert (
        recommendations.tagline + recommendations.overview + recommendations.poster_url
        != ""
    ).all()
    assert (recommendations.page_url != "").all()

    ratings_with_sessions_sql = f"""
        WITH ratings AS ({ingest_sql.LOAD_FLAT_RATINGS})
        FROM ratings UNION ALL SELECT session_id, rating, DATE '2005-07-01', item_id
        FROM (WITH {POSTS} FROM last_posts)"""
    expected = compute_popularity_baseline(awkward, ratings_with_sessions_sql)[-1]
    assert recommendations.popularity_good_pct.unique().tolist() == pytest.approx(
        [expected]
    )


@pytest.fixture
def demo_folder(tmp_path):
    for name, text in {
        "catalog/titles.csv": "1,2003,Alpha\n2,NULL,Beta\n3,1999,Unrated\n",
        "sample/ratings.csv": "user,rating,date,item\n7,5,2001-01-01,1\n7,4,2005-12-01,2\n8,,,2\n",
    }.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text(text)
    return tmp_path


def test_only_demo_mode_starts_without_raw_files(spark, demo_folder):
    assert tuple(start_up(spark, str(demo_folder), demo=True).counts) == (2, 2, 2)
    with pytest.raises(FileNotFoundError):
        start_up(spark, str(demo_folder))


def test_cli_start_up_writes_options(spark, demo_folder, caplog):
    output = str(demo_folder / "options")
    cli.main(["start-up", str(demo_folder), "--demo", "--output", output])
    assert collect_sorted_rows(spark.read.parquet(output)) == [
        (1, 2, "Beta"),
        (2, 1, "Alpha - 2003"),
    ]
    assert "loaded 2 ratings and 2 options" in caplog.text


def test_cli_lists_and_runs_queries(spark, small, capsys):
    cli.main(["list"])
    assert "mean_good_pct: The headline comparison" in capsys.readouterr().out
    cli.main(["query", "mean_good_pct", small])
    assert "popularity" in capsys.readouterr().out
    assert cli.day("2005/6/30") == cli.day("2005-06-30") == date(2005, 6, 30)
