"""Command-line interface: ``python -m reelrank <command> --help``."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from reelrank import defaults, filesystem
from reelrank.functions.links import DEFAULT_SITE_URLS, SiteUrls
from reelrank.jobs.batch_run import run_application, run_validation
from reelrank.jobs.form import serve_form
from reelrank.jobs.settings import Settings
from reelrank.jobs.start_up import start_up
from reelrank.operators.catalog import catalog_options
from reelrank.plans.registry import all_queries
from reelrank.session import build_session
from reelrank.sources.line_archive import archive_files
from reelrank.sources.metadata_files import (
    export_cache,
    open_cache,
    read_metadata_as_cache,
)
from reelrank.sources.tables import SCHEMAS
from reelrank.workspace import temporary_scratch

CACHE_CSV = "cache.csv"


def day(text: str) -> date:
    """Parse a date formatted as 2005-06-30 or 2005/6/30."""
    return datetime.strptime(text.replace("/", "-"), "%Y-%m-%d").date()


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _run_startup(spark: SparkSession, args: argparse.Namespace) -> None:
    startup_data = start_up(spark, args.data, args.cutoff, args.demo)
    _write_or_show(
        catalog_options(startup_data.options).orderBy("option_no"), args.output
    )


def _run_validate(spark: SparkSession, args: argparse.Namespace) -> None:
    report = run_validation(spark, args.raw, args.output, args.cutoff, args.train_on)
    report.read("means").show()
    print(f"report: {report.path}")


def _load_lookup_inputs(spark: SparkSession, args: argparse.Namespace) -> dict:
    csv_path = f"{args.data}/{CACHE_CSV}"
    initial_cache = (
        read_metadata_as_cache(spark, csv_path)
        if filesystem.exists(spark, csv_path)
        else None
    )
    return {
        "submissions": spark.read.schema(SCHEMAS["submissions"]).parquet(
            args.submissions
        ),
        "cache": open_cache(spark, f"{args.data}/cache", initial_cache),
        "hits": spark.read.schema(SCHEMAS["search_hits"]).parquet(args.hits),
    }


def _sites_from_args(args: argparse.Namespace) -> SiteUrls:
    return SiteUrls(args.page_site, args.poster_site, args.search_site)


def _run_form(spark: SparkSession, args: argparse.Namespace) -> None:
    pages = serve_form(
        options=start_up(spark, args.data, args.cutoff, args.demo).options,
        csv_path=f"{args.data}/{CACHE_CSV}",
        sites=_sites_from_args(args),
        **_load_lookup_inputs(spark, args),
    )
    _write_or_show(pages.orderBy("session_id", "seq"), args.output)


def _run_recommend(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = Settings(
        args.cutoff, args.train_on, args.keep, args.n, args.k, _sites_from_args(args)
    )
    inputs = _load_lookup_inputs(spark, args)
    result = run_application(
        spark, args.data, args.run, settings=settings, demo=args.demo, **inputs
    )
    export_cache(inputs["cache"], f"{args.data}/{CACHE_CSV}")
    _write_or_show(
        result.recommendations.orderBy("session_id", "rec_rank"), args.output
    )
    result.report.read("means").show()
    print(f"report: {result.report.path}")


def _run_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    archive_files(spark, args.files, args.bytes).write.parquet(args.table)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(all_queries()[args.name](spark, args.tables), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelrank", description="Movie recommendations on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not name one"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    cutoff_parser = argparse.ArgumentParser(add_help=False)
    cutoff_parser.add_argument(
        "--cutoff", type=day, default=defaults.CUTOFF_DATE, help="ingest later ratings"
    )
    data_parser = argparse.ArgumentParser(add_help=False, parents=[cutoff_parser])
    data_parser.add_argument("data", help="folder with catalog/, and raw/ or sample/")
    data_parser.add_argument(
        "--demo", action="store_true", help="read sample/ instead of raw/"
    )
    train_parser = argparse.ArgumentParser(add_help=False)
    train_parser.add_argument(
        "--train-on", choices=["earliest", "latest"], default="earliest"
    )
    lookup_parser = argparse.ArgumentParser(add_help=False)
    lookup_parser.add_argument(
        "--submissions", required=True, help="Parquet table of the posts"
    )
    lookup_parser.add_argument(
        "--hits", required=True, help="Parquet table of the search hits"
    )
    for link_type, base_url in asdict(DEFAULT_SITE_URLS).items():
        lookup_parser.add_argument(
            f"--{link_type}-site", default=base_url, help=f"how {link_type} links start"
        )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write all rows here as Parquet instead of showing some"
    )

    command = commands.add_parser(
        "start-up", parents=[data_parser, output_parser], help="list the options"
    )
    command.set_defaults(action=_run_startup)

    command = commands.add_parser(
        "validate", parents=[cutoff_parser, train_parser], help="judge the model"
    )
    command.add_argument("raw", help="folder with the block files")
    command.add_argument("output", help="folder for the flat ratings and the report")
    command.set_defaults(action=_run_validate)

    serving_parsers = [data_parser, lookup_parser, output_parser]
    command = commands.add_parser(
        "form", parents=serving_parsers, help="show the page of every post"
    )
    command.set_defaults(action=_run_form)

    command = commands.add_parser(
        "recommend",
        parents=[*serving_parsers, train_parser],
        help="retrain and serve the sessions",
    )
    command.add_argument(
        "run", help="folder for this run's stages; name it again to resume"
    )
    command.add_argument(
        "-n", type=int, default=defaults.N_RECOMMENDATIONS, help="movies per session"
    )
    command.add_argument(
        "-k", type=int, default=defaults.N_CANDIDATES, help="candidates for them"
    )
    command.add_argument(
        "--keep", choices=["last", "all"], default="last", help="of re-ratings"
    )
    command.set_defaults(action=_run_recommend)

    command = commands.add_parser(
        "archive", help="turn text files into a table of lines"
    )
    command.add_argument("files", help="a file, folder or pattern")
    command.add_argument("table", help="where to write the Parquet table")
    command.add_argument(
        "--bytes", action="store_true", help="keep the lines undecoded"
    )
    command.set_defaults(action=_run_archive)

    command = commands.add_parser(
        "query", parents=[output_parser], help="run a ready-made query"
    )
    command.add_argument("name", choices=all_queries(), metavar="name")
    command.add_argument("tables", help="folder with the input tables")
    command.set_defaults(action=_run_query)

    commands.add_parser("list", help="list the ready-made queries")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("reelrank").setLevel(logging.INFO)
    spark = build_session(args.master)
    with temporary_scratch(spark):
        args.action(spark, args)
