"""Command-line interface: `python -m hearthbook <query or job> <data directory> [options]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from hearthbook.catalog import get_entry_points
from hearthbook.jobs.balance import ReconciliationError
from hearthbook.jobs.pages import PAGES
from hearthbook.jobs.refresh import JOBS, HouseholdsFailedError
from hearthbook.session import build_session

EXIT_HOUSEHOLDS_FAILED = 3
EXIT_RECONCILIATION_FAILED = 4

# Each subcommand exposes only the options that match its entry point's parameter names.
_OPTIONS = {
    "output_dir": {"help": "folder for the job's outputs", "required": True},
    "drop_dir": {"help": "folder with a household_id=<n> folder per household"},
    "store_dir": {
        "help": "start from the transactions that bucket_transactions stored in this folder"
    },
    "merged_dir": {
        "help": "take the transactions that merge_transaction_exports keeps in this folder"
    },
    "household_id": {"type": int, "help": "show only this household"},
    "by_household": {
        "action": "store_true",
        "help": "also record the money in and out for each household",
    },
    "follow_renames": {
        "action": "store_true",
        "help": "take a line that replaced another for the same line",
    },
    "adjust_splits": {
        "action": "store_true",
        "help": "find and undo stock splits in the closes first",
    },
    "page": {"choices": PAGES, "help": "the table to show"},
    "pages_dir": {"help": "a folder in which to publish all tables of both pages"},
    "as_of": {"type": date.fromisoformat, "help": "the date of the run"},
    "start": {"type": date.fromisoformat, "help": "the first day of price history"},
    "loaded_as_of": {
        "type": date.fromisoformat,
        "help": "the snapshot date of the loaded exports",
    },
    "files_per_batch": {"type": int, "help": "the most input files in one micro-batch"},
    "jobs": {"nargs": "+", "choices": list(JOBS), "help": "the jobs to run"},
    "run_id": {
        "help": "a name for this run; a restart under the same name skips finished jobs"
    },
    "strict": {
        "action": "store_true",
        "help": f"exit with status {EXIT_HOUSEHOLDS_FAILED} if any household failed",
    },
}


def _build_parser(functions: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="hearthbook", description="Run a query or job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, function in sorted(functions.items()):
        doc = inspect.getdoc(function)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.set_defaults(function=function)
        command.add_argument("data_dir", help="folder that holds the input tables")
        command.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new Parquet folder, not the screen",
        )
        for parameter in inspect.signature(function).parameters.values():
            if parameter.name in _OPTIONS:
                kwargs = {
                    "required": parameter.default is parameter.empty,
                    **_OPTIONS[parameter.name],
                }
                command.add_argument(
                    "--" + parameter.name.replace("_", "-"),
                    default=argparse.SUPPRESS,
                    **kwargs,
                )
    return parser


def main(
    argv: Sequence[str] | None = None, functions: Mapping[str, Callable] | None = None
) -> int:
    """Run the selected entry point and return the exit code. `functions` defaults to the household queries and jobs."""
    args = vars(_build_parser(functions or get_entry_points()).parse_args(argv))
    function = args.pop("function")
    save_path = args.pop("save")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger = logging.getLogger(__package__)
    logger.setLevel(logging.INFO)
    exit_code = 0
    try:
        result_df = function(build_session(), **args)
    except HouseholdsFailedError as exc:
        logger.error("%s", exc)
        result_df, exit_code = exc.outcomes, EXIT_HOUSEHOLDS_FAILED
    except ReconciliationError as exc:
        logger.error("%s", exc)
        return EXIT_RECONCILIATION_FAILED
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=False)
    return exit_code
