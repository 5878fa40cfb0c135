"""Run one corpus operator with its production settings: ``python -m txlens.llm NAME DATA_DIR OUTPUT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from txlens.llm import queries
from txlens.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected function from ``queries`` and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="txlens.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument(
        "--master", help="a Spark master URL; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(metavar="operator", required=True)
    for name, query in vars(queries).items():
        if inspect.isfunction(query) and query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=inspect.getdoc(query).replace("``", "")
            )
            subparser.add_argument(
                "data_dir", help="the folder that holds the tables as <table>.parquet"
            )
            subparser.add_argument("output", help="a new Parquet folder")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(args.master), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
