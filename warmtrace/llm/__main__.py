"""Run one corpus operator on a data folder and store its result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.sql import SparkSession

from warmtrace.llm import queries
from warmtrace.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {query.__doc__}" for name, query in QUERIES.items()
    )
    parser = ArgumentParser(
        "warmtrace.llm",
        None,
        __doc__,
        epilog,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of the queries below"
    )
    parser.add_argument("data", help="the folder with the input tables")
    parser.add_argument("out", help="a new folder for the result")
    args = parser.parse_args(argv)
    QUERIES[args.query](spark or build_session(args.query), args.data).write.parquet(
        args.out
    )


if __name__ == "__main__":
    main()
