"""Command-line interface: run a job on a directory of tables and show or export the result."""

from __future__ import annotations

import argparse
import inspect
import os
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from shelfpulse.jobs import JOBS
from shelfpulse.session import build_session
from shelfpulse.sources.exports import FORMATS, write_export

_TYPE_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    export_dir, file_format, cores = (
        options.pop(name) for name in ("export", "format", "local_cores")
    )
    # Under spark-submit, the JVM is already running and the master is already set.
    if cores is None and "PYSPARK_GATEWAY_PORT" not in os.environ:
        cores = os.cpu_count()
    result_df = job(build_session(cores), **options)
    if export_dir:
        write_export(result_df, export_dir, file_format)
    else:
        result_df.show(truncate=40)


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter."""
    parser = argparse.ArgumentParser(prog="shelfpulse", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("%", "%%").replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--export", metavar="FOLDER", help="write the result here"
        )
        subparser.add_argument(
            "--format", choices=FORMATS, default="parquet", help="of the export"
        )
        subparser.add_argument(
            "--local-cores", type=int, help="run on this many local cores"
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    type_hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        if kwargs := _get_argparse_kwargs(type_hints[name]):
            default = parameter.default
            default_label = "the current date" if name == "today" else default
            flag = "--" + name.replace("_", "-")
            subparser.add_argument(
                flag, default=default, help=f"default: {default_label}", **kwargs
            )


def _get_argparse_kwargs(annotation: object) -> dict | None:
    """Return the ``add_argument`` kwargs for a type, or ``None`` if the CLI cannot parse it."""
    origin = typing.get_origin(annotation)
    type_args = typing.get_args(annotation)
    if origin is types.UnionType:
        return _get_argparse_kwargs(type_args[0])
    if origin is Sequence:
        return {**_get_argparse_kwargs(type_args[0]), "nargs": "+"}
    if origin is typing.Literal:
        return {"choices": type_args}
    if annotation is bool:
        return {"action": "store_true"}
    return {"type": _TYPE_PARSERS[annotation]} if annotation in _TYPE_PARSERS else None
