"""Apply one corpus operator to a dataset, and store its result."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.llm.queries import QUERIES
from tallyhouse.session import session_builder


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one query. Invalid arguments exit with a usage message before Spark starts."""
    parser = argparse.ArgumentParser(
        prog="python -m tallyhouse.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        summary = inspect.getdoc(query).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(
            query.__name__, help=summary, description=summary
        )
        subparser.add_argument(
            "data_dir", help="the folder of the dataset's Parquet tables"
        )
        subparser.add_argument("output_path", help="the Parquet table to create")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result_df = args.query(spark or session_builder().getOrCreate(), args.data_dir)
    result_df.write.parquet(args.output_path)


if __name__ == "__main__":
    main()
