"""Run one corpus operator on a data folder, and store its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from cabcart.llm import queries

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query. Exits with an error on failure, e.g. if the output path exists."""
    parser = argparse.ArgumentParser(
        prog="python -m cabcart.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:28}{function.__doc__}" for name, function in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of those below"
    )
    parser.add_argument(
        "--data", required=True, help="folder of tables named NAME.parquet"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"cabcart {args.name}")
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    QUERIES[args.name](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
