"""Run a predefined corpus query: ``python -m reelrank.llm QUERY TABLES [--output OUT]``."""

import argparse
from collections.abc import Sequence

from reelrank.llm import queries
from reelrank.session import build_session

QUERIES = {
    "contamination": queries.benchmark_contamination,
    "passages": queries.deduplicated_passages,
    "quality": queries.quality_scores,
    "mix": queries.source_mix,
    "toxicity": queries.toxicity_scores,
    "near-duplicates": queries.near_duplicate_components,
    "licenses": queries.license_report,
    "secrets": queries.secret_report,
    "languages": queries.document_languages,
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="reelrank.llm", description="Report on a text corpus."
    )
    commands = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        command = commands.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        command.add_argument("tables", help="folder of the input tables")
        command.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
    args = parser.parse_args(argv)

    result = QUERIES[args.query](build_session(), args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
