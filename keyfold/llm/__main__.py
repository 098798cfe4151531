"""Run a corpus operator on a directory of tables: ``python -m keyfold.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from keyfold.jobs.tables import publish_table
from keyfold.llm import queries
from keyfold.session import get_or_create_session
from keyfold.sources.store import Store


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested query, publish its result, and print the output path."""
    parser = argparse.ArgumentParser(prog="keyfold.llm")
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=query.__doc__
            )
            subparser.set_defaults(query=query)
            subparser.add_argument("data_dir")
            subparser.add_argument("output")
    args = parser.parse_args(argv)
    name = args.query.__name__
    spark = get_or_create_session(f"keyfold {name}")
    publish_table(args.query(spark, args.data_dir), args.output, name)
    print(Store(spark, args.output).path("result"))


if __name__ == "__main__":
    main()
