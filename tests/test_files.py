"""Tests for the readers and writers using files on disk. Malformed lines are synthetic."""

from datetime import date
from itertools import product
from pathlib import Path

import pytest

from reelrank.operators.blocks import audit_blocks, parse_block_ratings, with_chunks
from reelrank.plans import ingest_sql, streams_sql
from reelrank.sources import metadata_files, rating_files
from reelrank.sources.catalog_files import read_catalog
from reelrank.sources.line_archive import archive_files, restore_files
from reelrank.sources.tables import SCHEMAS, read_table
from reelrank.workspace import summary_frame
from tests.support.tables import (
    assert_rows_equal,
    number_lines,
    collect_sorted_rows,
    run_sql,
)

CUTOFF = date(2005, 6, 30)
RECENT_RATINGS = [
    (10, 5, date(2005, 7, 1), 1),
    (10, 2, date(2005, 11, 15), 3),
    (12, 4, date(2005, 11, 16), 4),
    (11, 1, date(2005, 12, 31), 4),
]


@pytest.fixture
def raw(tmp_path) -> Path:
    folder = tmp_path / "raw"
    folder.mkdir()
    (folder / "combined_data_1.txt").write_text(
        "1:\n10,5,2005-07-01\n11,3,2005-06-30\n2:\n3:\n10,2,2005-11-15"
    )
    (folder / "combined_data_2.txt").write_bytes(
        b"99,5,2005-08-01\r\n4:\r\n12,4,2005-11-16\r\n11,1,2005-12-31\r\n"
    )
    (folder / "notes.txt").write_text("5:\n13,5,2005-08-01\n")
    return folder


def test_block_headers_apply_only_within_their_file(spark, raw):
    assert_rows_equal(
        rating_files.read_rating_blocks(spark, str(raw), CUTOFF), RECENT_RATINGS
    )
    assert_rows_equal(
        rating_files.read_rating_blocks(spark, str(raw)),
        [*RECENT_RATINGS, (11, 3, CUTOFF, 1)],
    )


def test_missing_block_files_raise_file_not_found(spark, tmp_path):
    for folder in (tmp_path, tmp_path / "missing"):
        with pytest.raises(FileNotFoundError, match="combined_data_"):
            rating_files.read_rating_blocks(spark, str(folder))


def test_blocks_can_span_input_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 2048})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 25})
    block_sizes = {"7:": 900, "8:": 0, "9:": 3, "broken:": 400, "10:": 500}
    lines = [
        line
        for header, size in block_sizes.items()
        for line in [header, *(f"{user},4,2005-08-01" for user in range(size))]
    ]
    (tmp_path / "combined_data_1.txt").write_text("\n".join(lines))
    (tmp_path / "combined_data_2.txt").write_text("\n".join(lines[1:400]))
    expected = [
        (user, 4, date(2005, 8, 1), int(header[:-1]))
        for header, size in block_sizes.items()
        if header != "broken:"
        for user in range(size)
    ]
    assert_rows_equal(rating_files.read_rating_blocks(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("lines_per_chunk", [1, 3, 50])
def test_results_are_independent_of_chunk_size(spark, awkward, lines_per_chunk):
    lines = with_chunks(
        read_table(spark, awkward, "rating_block_lines"), lines_per_chunk
    )
    assert_rows_equal(
        audit_blocks(lines), run_sql(awkward, ingest_sql.AUDIT_RATING_BLOCK_FILES)[1]
    )
    _, expected = run_sql(awkward, streams_sql.STREAM_RATING_BLOCK_FILES)
    assert_rows_equal(parse_block_ratings(lines, CUTOFF), expected)


def test_restored_multipart_files_read_as_whole_files(spark, awkward, tmp_path):
    blocks_path = str(tmp_path / "blocks")
    flat_path = str(tmp_path / "flat")
    restore_files(
        read_table(spark, awkward, "rating_block_lines"), blocks_path, lines_per_part=40
    )
    csv_lines = read_table(spark, awkward, "rating_csv_lines")
    restore_files(
        csv_lines, flat_path, header=rating_files.CSV_HEADER, lines_per_part=40
    )

    assert len(list(tmp_path.glob("blocks/combined_data_1.txt/*"))) == 10
    ingested = rating_files.read_rating_blocks(spark, blocks_path, CUTOFF)
    assert_rows_equal(ingested, run_sql(awkward, ingest_sql.INGEST_RATING_BLOCKS)[1])
    loaded = rating_files.read_ratings(spark, flat_path)
    assert_rows_equal(loaded, run_sql(awkward, ingest_sql.LOAD_FLAT_RATINGS)[1])


@pytest.mark.parametrize("table", ["rating_block_lines", "catalog_lines"])
def test_restore_and_archive_round_trip(spark, awkward, tmp_path, configure, table):
    lines = read_table(spark, awkward, table)
    content_col = lines.columns[-1]
    expected = collect_sorted_rows(lines)
    restore_files(lines, str(tmp_path / "files"), content_col, lines_per_part=300)
    configure({"spark.sql.files.maxPartitionBytes": 4096})
    assert_rows_equal(
        archive_files(spark, str(tmp_path / "files"), content_col == "line_bytes"),
        expected,
    )


def write_incomplete_output(path):
    Path(path).mkdir(parents=True)
    Path(path, "part-0.csv").write_text("user,rating,date,item\n66,6,2005-12-06,6\n")


def test_ingest_runs_once_per_cutoff_and_reruns_if_incomplete(spark, raw, tmp_path):
    output = str(tmp_path / "flat")
    later_cutoff = date(2005, 11, 15)
    write_incomplete_output(rating_files.flat_output_path(output, later_cutoff))

    runs = [
        rating_files.materialize_ratings(spark, str(source), output, cutoff)
        for source, cutoff in [
            (raw, CUTOFF),
            (raw, later_cutoff),
            (tmp_path / "gone", CUTOFF),
        ]
    ]
    assert [run.ingested for run in runs] == [True, True, False]
    for run, expected in zip(
        runs, [RECENT_RATINGS, RECENT_RATINGS[2:], RECENT_RATINGS]
    ):
        assert_rows_equal(run.ratings, expected)


def test_cutoff_folder_contains_only_last_successful_ingest(
    spark, raw, tmp_path, monkeypatch
):
    output = str(tmp_path / "flat")
    cutoff_path = rating_files.flat_output_path(output, CUTOFF)
    write_incomplete_output(cutoff_path)
    assert_rows_equal(
        rating_files.ingest_blocks(spark, str(raw), output), RECENT_RATINGS
    )
    (raw / "combined_data_2.txt").write_text("")
    assert_rows_equal(
        rating_files.ingest_blocks(spark, str(raw), output), RECENT_RATINGS[:2]
    )

    def interrupt_write(_, path):
        write_incomplete_output(path)
        raise InterruptedError

    monkeypatch.setattr(rating_files, "write_ratings", interrupt_write)
    with pytest.raises(InterruptedError):
        rating_files.ingest_blocks(spark, str(raw), output)
    for folder in (cutoff_path, output):
        assert_rows_equal(rating_files.read_ratings(spark, folder), RECENT_RATINGS[:2])
    assert_rows_equal(
        rating_files.materialize_ratings(spark, str(raw), output).ratings,
        RECENT_RATINGS[:2],
    )


def test_ingest_materializes_and_shuffles_only_chunk_summaries(
    spark, raw, tmp_path, executed_plans
):
    rating_files.ingest_blocks(spark, str(raw), str(tmp_path / "flat"))
    summaries_plan, ratings_plan = executed_plans
    assert "partial_max_by" in summaries_plan and "user_id" not in summaries_plan
    assert "BroadcastExchange" in ratings_plan and " Exchange" not in ratings_plan


@pytest.mark.parametrize("lines_per_part", [1, 2, 100])
def test_lines_with_bom_are_rejected_for_any_part_size(spark, tmp_path, lines_per_part):
    def restore(name, lines, header=None):
        df = summary_frame(
            spark, number_lines(name, lines), SCHEMAS["rating_block_lines"]
        )
        restore_files(
            df, str(tmp_path / name), header=header, lines_per_part=lines_per_part
        )
        return str(tmp_path / name)

    bom, valid_line = "\ufeff", "10,5,2005-07-01"
    blocks_path = restore(
        "combined_data_1", [f"{bom}2:", valid_line, "1:", valid_line, bom + valid_line]
    )
    assert_rows_equal(
        rating_files.read_rating_blocks(spark, blocks_path), RECENT_RATINGS[:1]
    )
    flat_path = restore(
        "flat", ["", f"{valid_line},1", f"{bom}{valid_line},1"], rating_files.CSV_HEADER
    )
    assert_rows_equal(rating_files.read_ratings(spark, flat_path), RECENT_RATINGS[:1])
    titles_path = restore("titles", [f"{bom}1,NULL,A", "2,NULL,B", f"{bom}3,NULL,C"])
    assert collect_sorted_rows(read_catalog(spark, titles_path)) == [
        (2, None, "B", "B")
    ]


def test_first_line_of_flat_file_is_skipped_regardless_of_content(
    spark, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    for name, first_line in {
        "blank": "",
        "rating": "9,9,2005-09-09,9",
        "header": "user,rating",
    }.items():
        (tmp_path / name).write_text(
            "\n".join([first_line, *["10,5,2005-07-01,1"] * 20])
        )
    for split_bytes in (100, 1 << 30):
        configure({"spark.sql.files.maxPartitionBytes": split_bytes})
        assert_rows_equal(
            rating_files.read_ratings(spark, str(tmp_path)), RECENT_RATINGS[:1] * 60
        )


def test_batch_export_overwrites_then_appends_without_data_loss(spark, tmp_path):
    export_uri = (tmp_path / "export").as_uri()
    existing_df, *batches = (
        summary_frame(spark, rows, SCHEMAS["ratings"])
        for rows in ([(1, 1, CUTOFF, 1)], [], RECENT_RATINGS[:2], RECENT_RATINGS[1:])
    )
    rating_files.write_ratings(existing_df, export_uri)
    rating_files.export_batches(batches, export_uri, first_mode="overwrite")

    assert_rows_equal(
        rating_files.read_ratings(spark, export_uri),
        [*RECENT_RATINGS, RECENT_RATINGS[1]],
    )
    files = [part.read_text().splitlines() for part in tmp_path.glob("export/*.csv")]
    assert {lines[0] for lines in files} == {"user,rating,date,item"}
    assert any("10,5,2005-07-01,1" in lines for lines in files)


def test_catalog_reader_decodes_latin_1_and_preserves_commas_in_titles(spark, tmp_path):
    path = tmp_path / "titles.csv"
    path.write_bytes(
        "2,NULL,Beta\n3,1999,Good, Bad, Odd\n4,2001,Café\n".encode("iso-8859-1")
    )
    assert collect_sorted_rows(read_catalog(spark, str(path))) == [
        (2, None, "Beta", "Beta"),
        (3, 1999, "Good, Bad, Odd", "Good, Bad, Odd - 1999"),
        (4, 2001, "Café", "Café - 2001"),
    ]


def test_metadata_csv_round_trips_special_characters(spark, tmp_path):
    special_chars = ['"', ",", "\\", "\r", "\n", " ", "a", "\x00", "﻿", "#"]
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(special_chars, repeat=length)
    ]
    rows = [(text, "", text, "x", text) for text in texts]
    rows += [("",) * 5, tuple(metadata_files.CSV_HEADER.split(","))]
    schema = "label STRING, tagline STRING, overview STRING, poster_url STRING, page_url STRING"
    metadata_files.write_metadata(
        summary_frame(spark, rows, schema), str(tmp_path / "csv")
    )
    assert_rows_equal(metadata_files.read_metadata(spark, str(tmp_path / "csv")), rows)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_reads_external_metadata_csv_with_minimal_quoting(spark, tmp_path, ending):
    path = tmp_path / "cache.csv"
    records = ['Echo - 1989,,"Two\nlines, ""quoted""",,link', "Beta,,,,", ""]
    path.write_bytes(ending.join([metadata_files.CSV_HEADER, *records]).encode())
    assert collect_sorted_rows(metadata_files.read_metadata(spark, str(path))) == [
        ("Beta", "", "", "", ""),
        ("Echo - 1989", "", 'Two\nlines, "quoted"', "", "link"),
    ]
