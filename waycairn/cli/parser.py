"""Command-line argument parsing and command dispatch."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from waycairn.cli.jobs import Jobs
from waycairn.queries.catalog import all_queries
from waycairn.session import build_session
from waycairn.sources.raw import RawTables
from waycairn.sources.scratch import staging_scope
from waycairn.sources.warehouse import Warehouse

# Maps each job parameter name to its CLI argument name and argparse options.
_ARGUMENTS = {
    "answers": (
        "--answers",
        {"choices": ["captured", "extracts", "live"], "default": "captured"},
    ),
    "run_ts": ("--run-ts", {"help": "the time of the run, as ISO text in UTC"}),
    "user_agent": ("--user-agent", {"help": "who is asking, for --answers live"}),
    "encoder": (
        "--encoder",
        {
            "help": "a folder with model.onnx and tokenizer.json (default: hash the words)"
        },
    ),
    "folder": ("--folder", {"help": "a folder of GPX files (default: the raw table)"}),
    "every": (
        "--every",
        {"help": "the interval, such as '1 minute' (default: catch up and stop)"},
    ),
    "models": (
        "--model",
        {
            "dest": "models",
            "action": "append",
            "nargs": "+",
            "required": True,
            "metavar": ("URL NAME", "KEY_VARIABLE"),
            "help": "a chat model, and the environment variable that holds its key; repeat it to add fallbacks",
        },
    ),
    "forgive_typos": (
        "--forgive-typos",
        {"action": "store_true", "help": "locate misspelt place names too"},
    ),
    "whole_shapes": (
        "--whole-shapes",
        {"action": "store_true", "help": "count roads and parks without a near vertex"},
    ),
    "load_no": (
        "--load-no",
        {"type": int, "required": True, "help": "the number of the harvest"},
    ),
    "seconds": (
        "--seconds",
        {"type": int, "required": True, "help": "how long a plan may take"},
    ),
    "finish": (
        "--finish",
        {
            "action": "store_true",
            "help": "no more events will come, so settle the open plans",
        },
    ),
    "root": ("root", {"help": "the root hash that take-checkpoint printed"}),
    "source": ("source", {"help": "a folder of Parquet files"}),
    "destination": ("destination", {"help": "a folder that does not exist yet"}),
    "place": ("place", {}),
    "plan_id": ("plan_id", {}),
    "text": ("text", {}),
}


def _build_parser() -> argparse.ArgumentParser:
    data_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument("--data", required=True, help="the folder of raw tables")
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--namespace", required=True, help="the catalog namespace of the warehouse"
    )
    warehouse_parser.add_argument(
        "--location", help="where its tables are stored (default: the catalog's choice)"
    )

    parser = argparse.ArgumentParser(
        prog="waycairn", description="Place enrichment and outing planning on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in vars(Jobs).items():
        if not name.startswith("_"):
            job_parser = subparsers.add_parser(
                name.replace("_", "-"),
                help=job.__doc__,
                parents=[data_parser, warehouse_parser],
            )
            for parameter in list(inspect.signature(job).parameters)[1:]:
                arg_name, arg_options = _ARGUMENTS[parameter]
                job_parser.add_argument(arg_name, **arg_options)
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query.", parents=[data_parser]
    )
    query_parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--out", help="a new folder for the result as Parquet (default: show some rows)"
    )
    return parser


def _run_query(spark: SparkSession, name: str, data: str, out: str | None) -> None:
    df = all_queries()[name](spark, data)
    if out:
        df.write.parquet(out)
    else:
        df.show()


def _run_job(
    spark: SparkSession,
    command: str,
    data: str,
    namespace: str,
    location: str | None,
    **options,
) -> None:
    jobs = Jobs(RawTables(spark, data), Warehouse(spark, namespace, location))
    result = getattr(jobs, command.replace("-", "_"))(**options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif result is not None:
        print(result)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, logging every table write."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("waycairn").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    with staging_scope(spark):
        if command == "query":
            _run_query(spark, **options)
        else:
            _run_job(spark, command, **options)
