"""End-to-end CLI tests on a synthetic data folder."""

from datetime import datetime

import pytest

from reelrank import cli
from reelrank.sources.metadata_files import CSV_HEADER, read_metadata
from reelrank.sources.tables import SCHEMAS
from reelrank.workspace import summary_frame
from tests.support.tables import collect_sorted_rows

ITEMS = range(1, 13)


@pytest.fixture
def data(tmp_path):
    """Create a dataset where users like movies of the same id parity. Only movie 1 is cached."""
    lines = []
    for item in ITEMS:
        lines.append(f"{item}:")
        for user in range(30):
            rating_date = "2005-08-01" if (user + item) % 3 == 0 else "2005-12-20"
            lines.append(f"{user},{5 if user % 2 == item % 2 else 1},{rating_date}")
    for name, text in {
        "raw/combined_data_1.txt": "\n".join(lines),
        "catalog/titles.csv": "\n".join(f"{item},2000,Film {item}" for item in ITEMS),
        "cache.csv": f"{CSV_HEADER}\nFilm 1 - 2000,Cached,,,\n",
    }.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    return tmp_path


@pytest.fixture
def lookups(spark, data) -> list[str]:
    """Write search hits and one session that likes three odd-id movies; return the CLI arguments."""
    submissions = [
        (7, item, f"Film {item} - 2000", 4.0, datetime(2006, 1, 2))
        for item in (1, 3, 5)
    ]
    hits = [
        (f"Film {item}", 1, item, "2000-01-01", "Found", "", f"/{item}.jpg")
        for item in ITEMS
    ]
    arguments = ["--page-site=page/", "--poster-site=poster", "--search-site=find?"]
    for flag, table, rows in [
        ("submissions", "submissions", submissions),
        ("hits", "search_hits", hits),
    ]:
        summary_frame(spark, rows, SCHEMAS[table]).write.parquet(f"{data}/{table}")
        arguments.append(f"--{flag}={data}/{table}")
    return [*arguments, f"--output={data}/output"]


def test_recommend_writes_recommendations_and_validation_report(
    spark, data, lookups, capsys
):
    options = "-n 4 -k 9 --keep all --train-on latest --cutoff 2005/7/15".split()
    cli.main(["recommend", str(data), f"{data}/run", *options, *lookups])

    recommendations = spark.read.parquet(f"{data}/output").orderBy("rec_rank").collect()
    assert [row.rec_rank for row in recommendations] == [1, 2, 3, 4]
    assert {row.item_id for row in recommendations[:3]} == {7, 9, 11}
    for row in recommendations:
        assert row.page_url == f"page/{row.item_id}"
        assert row.poster_url == f"poster/{row.item_id}.jpg"
    assert read_metadata(spark, f"{data}/cache.csv").count() == 9
    assert (data / "flat" / "ratings-after-2005-07-15").is_dir()

    report_path = capsys.readouterr().out.rpartition("report: ")[2].strip()
    scores = spark.read.parquet(f"{report_path}/scores").filter("method = 'model'")
    assert collect_sorted_rows(scores.select("user_id", "good_pct")) == [
        (user, 100) for user in range(30)
    ]


def test_form_returns_page_urls_for_cache_hits_and_misses(spark, data, lookups):
    cli.main(["form", str(data), *lookups])
    assert collect_sorted_rows(
        spark.read.parquet(f"{data}/output").select("origin", "page_url")
    ) == [
        ("cache", "find?Film+1+2000"),
        ("lookup", "page/3"),
        ("lookup", "page/5"),
    ]
    assert read_metadata(spark, f"{data}/cache.csv").count() == 3


def test_validate_and_archive_process_raw_files(spark, data, capsys):
    cli.main(["validate", f"{data}/raw", f"{data}/validation"])
    report_path = capsys.readouterr().out.rpartition("report: ")[2].strip()
    means = collect_sorted_rows(
        spark.read.parquet(f"{report_path}/means").select("method", "n_users")
    )
    assert means == [("model", 30), ("popularity", 30)]

    cli.main(["archive", f"{data}/raw/*", f"{data}/lines"])
    archived = [
        row[2] for row in collect_sorted_rows(spark.read.parquet(f"{data}/lines"))
    ]
    assert archived == (data / "raw" / "combined_data_1.txt").read_text().splitlines()
