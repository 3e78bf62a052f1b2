"""`python -m tillroll.llm`: run a corpus query on a data folder, and write its result."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillroll.llm import queries
from tillroll.scratch import scratch_scope
from tillroll.session import build_session


@scratch_scope()
def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tillroll.llm", description="Prepare a corpus for training."
    )
    commands = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            command = commands.add_parser(name, help=query.__doc__.replace("%", "%%"))
            command.add_argument("data_dir")
            command.add_argument("output", help="a new Parquet folder")
            command.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(spark or build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
