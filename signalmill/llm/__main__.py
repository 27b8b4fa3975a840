"""``python -m signalmill.llm QUERY --data FOLDER --output FOLDER`` writes a corpus query's result as Parquet."""

import argparse
import inspect

from signalmill.llm import queries
from signalmill.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per public function in :mod:`signalmill.llm.queries`."""
    parser = argparse.ArgumentParser("signalmill.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(name, help=query.__doc__)
            subparser.add_argument(
                "--data", required=True, help="a folder with one NAME.parquet per table"
            )
            subparser.add_argument(
                "--output", required=True, help="a new folder for the result"
            )
            subparser.set_defaults(query=query)
    return parser


if __name__ == "__main__":
    options = build_parser().parse_args()
    with build_session(f"signalmill {options.query.__name__}") as spark:
        options.query(spark, options.data).write.parquet(options.output)
