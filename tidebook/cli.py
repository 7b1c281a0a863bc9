"""Command-line interface: ``python -m tidebook JOB [DATA_DIR] [--input TABLE=PATH ...] [options]``.

Each job's options are derived from the keyword parameters of its entry point.
"""

import argparse
import inspect
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Any, get_args, get_origin

from tidebook.catalog import Job, discover_jobs
from tidebook.periods import Period
from tidebook.session import build_session
from tidebook.sources.inputs import Inputs
from tidebook.sources.writers import write_table

_PARSERS = {Period: Period.parse, date: date.fromisoformat}


def _parse_named_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not (name and path):
        raise argparse.ArgumentTypeError(f"expected NAME=PATH, got {text!r}")
    return name, path


_NAMED_PATH_KWARGS = {
    "type": _parse_named_path,
    "action": "append",
    "default": [],
    "metavar": "NAME=PATH",
}


def _build_option_kwargs(parameter: inspect.Parameter) -> dict[str, Any]:
    if parameter.name == "out_dir":
        return {"required": True, "help": "folder for what the job writes"}
    if parameter.name == "views":
        return _NAMED_PATH_KWARGS | {
            "help": "a view and the path of its CSV files; may be repeated"
        }
    value_type = parameter.annotation
    is_sequence = get_origin(value_type) is Sequence
    if is_sequence:
        (value_type,) = get_args(value_type)
    display_default = (
        " ".join(map(str, parameter.default)) if is_sequence else parameter.default
    )
    return {
        "type": _PARSERS.get(value_type, value_type),
        "nargs": "+" if is_sequence else None,
        "default": parameter.default,
        "help": f"default: {display_default}".replace("%", "%%"),
    }


def _add_job_subcommand(subparsers: argparse.Action, name: str, job: Job) -> None:
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    subparser.set_defaults(job=job)
    subparser.add_argument("data_dir", nargs="?", help="folder with the input tables")
    subparser.add_argument(
        "--input",
        **_NAMED_PATH_KWARGS,
        help="a table that has a path of its own; may be repeated",
    )
    subparser.add_argument(
        "--result", help="write the returned rows as a new Parquet table"
    )
    subparser.add_argument(
        "--show", type=int, default=20, help="how many rows to print"
    )
    for parameter in inspect.signature(job).parameters.values():
        if parameter.default is not parameter.empty:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_option_kwargs(parameter),
            )


def build_parser(offered: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in ``offered``. Defaults to the ledger jobs."""
    parser = argparse.ArgumentParser(
        prog="tidebook", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((offered or discover_jobs()).items()):
        _add_job_subcommand(subparsers, name, job)
    return parser


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Job] | None = None
) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser(offered)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    n_rows_to_show = options.pop("show")
    data_dir = options.pop("data_dir")
    table_paths = dict(options.pop("input"))
    inputs = data_dir if data_dir and not table_paths else Inputs(table_paths, data_dir)
    if "views" in options:
        options["views"] = dict(options["views"])
    try:
        result_df = job(build_session(), inputs, **options)
    except (FileExistsError, FileNotFoundError, IsADirectoryError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if result_path:
        result_df = write_table(result_df, result_path)
    if n_rows_to_show:
        result_df.show(n_rows_to_show, truncate=40)
