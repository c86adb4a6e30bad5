"""Command-line interface. Each public function in the job modules is a subcommand, with its parameters as arguments."""

from __future__ import annotations

import argparse
import csv
import dataclasses
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from touchline.errors import TouchlineError
from touchline.plans import (
    cohorts,
    evaluation,
    features,
    feed,
    history,
    ingest,
    predictions,
    preparation,
    searches,
    streams,
    training,
    validation,
)
from touchline.session import build_session

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    ingest,
    features,
    history,
    feed,
    preparation,
    training,
    validation,
    searches,
    cohorts,
    evaluation,
    predictions,
    streams,
)

JOBS: dict[str, Job] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    job = JOBS[args.job]
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    try:
        result_df = job(spark, **_build_job_kwargs(job, args))
    except TouchlineError as error:
        print(f"{args.job}: {error}", file=sys.stderr)
        return 1

    if args.save:
        result_df.write.parquet(args.save)
    elif args.csv:
        writer = csv.writer(sys.stdout, lineterminator="\n")
        writer.writerow(result_df.columns)
        writer.writerows(result_df.toLocalIterator())
    else:
        result_df.show(truncate=60)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="touchline", description="Spark jobs for predicting football matches."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for param_name, param_type, default in _get_job_parameters(job):
            if dataclasses.is_dataclass(param_type):
                for field, field_type in get_type_hints(param_type).items():
                    _add_argument(
                        job_parser,
                        f"{param_name}_{field}",
                        field_type,
                        getattr(default, field),
                    )
            else:
                _add_argument(job_parser, param_name, param_type, default)
        output_group = job_parser.add_argument_group(
            "result (default: show the first rows)"
        ).add_mutually_exclusive_group()
        output_group.add_argument("--csv", action="store_true", help="print every row")
        output_group.add_argument(
            "--save", metavar="PATH", help="write every row to a new Parquet folder"
        )
        session_group = job_parser.add_argument_group("Spark session")
        session_group.add_argument("--master", help="such as local[8]")
        session_group.add_argument(
            "--conf", action="append", default=[], metavar="KEY=VALUE"
        )
    return parser


def _get_job_parameters(job: Job) -> list[tuple[str, Any, Any]]:
    """Return the name, type and default of each job parameter after the SparkSession."""
    type_hints = get_type_hints(job)
    return [
        (name, type_hints[name], param.default)
        for name, param in inspect.signature(job).parameters.items()
    ][1:]


def _add_argument(
    parser: argparse.ArgumentParser, name: str, kind: Any, default: Any
) -> None:
    if get_origin(kind) is UnionType:
        kind, _ = get_args(kind)
    value_type = get_args(kind)[0] if get_origin(kind) is Sequence else kind
    if default is inspect.Parameter.empty:
        parser.add_argument(name, type=value_type)
        return
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=value_type,
        default=default,
        nargs="*" if get_origin(kind) is Sequence else None,
        metavar=value_type.__name__.upper(),
        help=None if default is None else f"default: {default}",
    )


def _build_job_kwargs(job: Job, args: argparse.Namespace) -> dict[str, Any]:
    def resolve_argument(name: str, kind: Any) -> Any:
        if dataclasses.is_dataclass(kind):
            return kind(
                **{
                    field: getattr(args, f"{name}_{field}")
                    for field in get_type_hints(kind)
                }
            )
        return getattr(args, name)

    return {
        name: resolve_argument(name, param_type)
        for name, param_type, _ in _get_job_parameters(job)
    }
