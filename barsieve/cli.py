"""Run any job from the command line. A job's keyword options are its flags."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, is_dataclass, replace
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from barsieve.arguments import as_date
from barsieve.catalog import JOBS
from barsieve.session import create_local_session
from barsieve.sources.scratch import scratch_scope

# Dates must be passed explicitly; only the end date of a backfill has a sensible default.
_REQUIRED_DATES = ("day", "as_of", "train_until")
_DEFAULTS_TO_TODAY = "until"


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run a job, then print its first rows or write the full result to ``--out``."""
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    try:
        options = _resolve_options(args)
    except ValueError as error:
        parser.error(str(error))
    builder = SparkSession.builder.appName("barsieve")
    spark = create_local_session() if args.local else builder.getOrCreate()
    with scratch_scope():
        result = args.job(spark, args.data_dir, **options)
        if args.out:
            result.write.parquet(args.out)
        else:
            result.show(args.show, truncate=False)


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="barsieve", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        summary = doc.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(
            name.replace("_", "-"), help=summary, description=doc
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="folder of the input tables")
        command.add_argument(
            "--out", help="write the result as Parquet to this new folder"
        )
        command.add_argument(
            "--show", type=int, default=100, help="rows to print without --out"
        )
        command.add_argument(
            "--local", action="store_true", help="tune Spark for this machine"
        )
        for option, default in _get_option_defaults(job).items():
            flags = asdict(default) if is_dataclass(default) else {option: default}
            for flag, value in flags.items():
                command.add_argument(
                    f"--{flag.replace('_', '-')}", **_argument_kwargs(flag, value)
                )
    return parser


def _get_option_defaults(job: Callable) -> dict[str, Any]:
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.kind is param.KEYWORD_ONLY
    }


def _argument_kwargs(flag: str, default: Any) -> dict[str, Any]:
    if flag in _REQUIRED_DATES:
        return {"type": _parse_date_arg, "required": True, "help": "yyyy-MM-dd"}
    if flag == _DEFAULTS_TO_TODAY:
        return {
            "type": _parse_date_arg,
            "default": date.today(),
            "help": "yyyy-MM-dd, default today",
        }
    if flag == "store_dir":
        return {"required": True, "help": "folder to write to; may be the data folder"}
    if isinstance(default, tuple):
        return {
            "type": json.loads,
            "default": default,
            "help": f"default {json.dumps(default)}",
        }
    arg_type = (
        int if flag == "files_per_batch" else str if default is None else type(default)
    )
    return {"type": arg_type, "default": default, "help": f"default {default}"}


def _parse_date_arg(text: str) -> date:
    try:
        return as_date(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _resolve_options(args: argparse.Namespace) -> dict[str, Any]:
    def resolve(option: str, default: Any) -> Any:
        if is_dataclass(default):
            return replace(
                default, **{name: getattr(args, name) for name in asdict(default)}
            )
        return getattr(args, option)

    return {
        option: resolve(option, default)
        for option, default in _get_option_defaults(args.job).items()
    }
