"""Command-line interface: one subcommand per job, with an option for each of the job's keyword arguments."""

import argparse
import dataclasses
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from claimsift.catalog import JOBS
from claimsift.errors import InvalidInputError, NotFoundError
from claimsift.session import build_session

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}

_OPTION_HELP = {
    "output_dir": "where to save, and where to find what earlier runs saved",
    "model_dir": "the model to use, if it isn't among the input tables",
    "trained_at": "when the model was trained (YYYY-MM-DDTHH:MM:SS), which names its version",
    "batch_date": "only the batch of this day (YYYY-MM-DD)",
    "folder": "a real folder, or one file, to read instead of the file table",
    "files_per_batch": "the most input files that one micro-batch takes",
    "every": "keep running, and look for new files at this interval, such as '5 minutes'",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified on the command line and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimsift").setLevel(logging.INFO)
    job = JOBS[options["job"]]
    try:
        job_kwargs = {
            parameter.name: _resolve_argument(parameter, options)
            for parameter in _get_keyword_parameters(job)
        }
        result_df = job(
            build_session(options["master"]), options["data_dir"], **job_kwargs
        )
    except (InvalidInputError, NotFoundError) as error:
        print(f"claimsift: {error}", file=sys.stderr)
        return 1
    if options["save_result"]:
        result_df.write.parquet(options["save_result"])
    else:
        result_df.show(options["show"], truncate=60)
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="claimsift",
        description="Billing quality, drift and anomaly jobs on Spark.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument("data_dir", help="the folder with the input tables")
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit gives it"
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
        command.add_argument(
            "--save-result",
            metavar="PATH",
            help="write the result to this new Parquet folder",
        )
        for parameter in _get_keyword_parameters(job):
            if dataclasses.is_dataclass(parameter.annotation):
                for field in dataclasses.fields(parameter.annotation):
                    _add_option(command, field.name, field.type, field.default)
            else:
                _add_option(
                    command, parameter.name, parameter.annotation, parameter.default
                )
    return parser


def _get_keyword_parameters(job: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(
    command: argparse.ArgumentParser, name: str, annotation, default
) -> None:
    arg_type = (typing.get_args(annotation) or [annotation])[0]
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if arg_type is bool
        else {"type": _PARSERS.get(arg_type, arg_type)}
    )
    is_required = default is inspect.Parameter.empty
    help_text = _OPTION_HELP.get(
        name, None if is_required or default is None else f"default: {default}"
    )
    command.add_argument(
        f"--{name.replace('_', '-')}",
        required=is_required,
        default=default,
        help=help_text,
        **kwargs,
    )


def _resolve_argument(parameter: inspect.Parameter, options: dict):
    if dataclasses.is_dataclass(parameter.annotation):
        field_names = [field.name for field in dataclasses.fields(parameter.annotation)]
        return parameter.annotation(**{name: options[name] for name in field_names})
    return options[parameter.name]
