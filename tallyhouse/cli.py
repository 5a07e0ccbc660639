"""Clean, repair and report per-town referendum returns."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions.rounding import ROUNDING_MODES
from tallyhouse.jobs.batch import run_analyst_job, run_batch_job
from tallyhouse.jobs.current_returns import run_merge_job
from tallyhouse.jobs.stream import (
    run_consumer,
    run_ingest_job,
    run_producer,
    run_relay_job,
    run_stream_job,
)
from tallyhouse.jobs.strict import run_strict_job
from tallyhouse.jobs.tables import load_dataset
from tallyhouse.plans.catalog import QUERIES
from tallyhouse.session import session_builder

JOBS = {
    "batch": run_batch_job,
    "analyst": run_analyst_job,
    "strict": run_strict_job,
    "stream": run_stream_job,
    "publish": run_producer,
    "consume": run_consumer,
    "relay": run_relay_job,
    "ingest": run_ingest_job,
    "merge": run_merge_job,
    "load": load_dataset,
}

_HELP = {
    "input_path": "the returns: a file, a folder or a glob",
    "table_path": "a Parquet table of returns whose return_id rises from load to load",
    "registry_path": "the registry: JSON files of one page each, or a Parquet table of pages",
    "log_location": "the message log: a folder, or kafka://host:port",
    "log_folder": "the folder of the message log",
    "output_dir": "the folder to write to",
    "output_path": "the folder to create",
    "data_dir": "the folder of the dataset's Parquet tables",
    "line_end": "the only line end of the input; by default LF, CRLF and CR all count",
    "stem": "the name that the report file carries",
    "rounding": "how to break ties in the fourth decimal",
    "fallback": "the region that unknown ones count for; with '' they keep their names",
    "precedence": "the three feeds, separated by commas, the most trusted first",
    "max_votes_no": "more no votes than this make an outlier",
    "min_voters_m": "fewer male voters than this make an outlier",
    "max_contested": "more contested ballots than this make an outlier",
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand per job and a ``query`` subcommand per named query."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        _add_command(subparsers, name, job)
    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a dataset."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, function in QUERIES.items():
        _add_command(query_subparsers, name, function)
    return parser


def _add_command(
    subparsers, name: str, function: Callable[..., DataFrame | None]
) -> None:
    """Add a subcommand based on the function's signature, skipping the leading SparkSession.

    Required parameters become positional arguments, and those with defaults become options.
    """
    summary = inspect.getdoc(function).splitlines()[0].replace("``", "")
    parser = subparsers.add_parser(name, help=summary, description=summary)
    parser.set_defaults(function=function)
    for parameter in list(inspect.signature(function).parameters.values())[1:]:
        option = f"--{parameter.name.replace('_', '-')}"
        help_text = _HELP.get(parameter.name)
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, help=help_text)
        elif parameter.name == "rounding":
            parser.add_argument(
                option, choices=ROUNDING_MODES, default="half_up", help=help_text
            )
        else:
            arg_type = str if parameter.default is None else type(parameter.default)
            parser.add_argument(
                option, type=arg_type, default=parameter.default, help=help_text
            )
    parser.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="store the result as a new Parquet table"
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command. Invalid arguments exit with a usage message before Spark starts."""
    parser = build_parser()
    arguments = vars(parser.parse_args(argv))
    function, num_rows, save_path = (
        arguments.pop(name) for name in ("function", "show", "save")
    )
    if "rounding" in arguments:
        arguments["rounding"] = ROUNDING_MODES[arguments["rounding"]]
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        result = function(spark or session_builder().getOrCreate(), **arguments)
    except (FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")
    if result is not None and save_path:
        result.write.parquet(save_path)
    elif result is not None and num_rows:
        result.show(num_rows, truncate=40)
