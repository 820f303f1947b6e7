"""Command-line entry point: ``python -m tillhouse.llm QUERY CORPUS OUTPUT``."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from tillhouse.registry import discover_queries
from tillhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        "tillhouse.llm", description="Run a ready-made query on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in discover_queries("llm").items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("corpus", help="the folder that holds the tables")
        subparser.add_argument("output", help="a new folder for the result as Parquet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
