"""Command-line interface with one subcommand per job and options for the job's parameters."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from pathlib import Path

from placewise.catalog import available_jobs
from placewise.models.examples import HoldOut
from placewise.models.run_config import REGRESSORS, InvalidConfig, RunConfig
from placewise.runtime import build_session
from placewise.schema import SchemaError
from placewise.sources.exports import ExportChangedError
from placewise.sources.tables import LINE_BREAKS_SETTING
from placewise.streaming.feed import TriggerConfig


def main(
    argv: Sequence[str] | None = None, jobs: dict[str, Callable] | None = None
) -> None:
    """Run the job selected on the command line, then save or print its result."""
    jobs = jobs or available_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("placewise").setLevel(logging.INFO)
    try:
        job_kwargs = _build_job_kwargs(jobs[args.job], args)
        spark = build_session(args.master)
        if args.csv_line_breaks:
            spark.conf.set(LINE_BREAKS_SETTING, args.csv_line_breaks)
        result_df = jobs[args.job](spark, args.data_dir, **job_kwargs)
    except (ExportChangedError, FileNotFoundError, InvalidConfig, SchemaError) as exc:
        parser.exit(1, f"{args.job}: {exc}\n")
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show)


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="placewise")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--master", help="Spark master, if not run with spark-submit"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="new Parquet folder for the result"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
        subparser.add_argument(
            "--csv-line-breaks",
            choices=("true", "false"),
            help="whether quoted CSV fields hold line breaks; by default an extra pass finds out",
        )
        for param in _get_job_parameters(job):
            _add_options(subparser, param, param.name)
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_options(
    parser: argparse.ArgumentParser, param: inspect.Parameter, name: str
) -> None:
    param_type = param.annotation
    if param_type is RunConfig:
        parser.add_argument("--config", type=Path, help="JSON file with a run config")
        parser.add_argument("--model-kind", choices=REGRESSORS, default=REGRESSORS[0])
    elif param_type in (HoldOut, TriggerConfig):
        for field in inspect.signature(param_type).parameters.values():
            _add_options(parser, field, f"{name}_{field.name}")
    else:
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=(typing.get_args(param_type) or [param_type])[0],
            nargs="+" if typing.get_origin(param_type) is Sequence else None,
            default=param.default,
            help="default: %(default)s",
        )


def _build_job_kwargs(job: Callable, args: argparse.Namespace) -> dict:
    job_kwargs = {}
    for param in _get_job_parameters(job):
        name, param_type = param.name, param.annotation
        if param_type is RunConfig:
            job_kwargs[name] = RunConfig.default_for(args.model_kind)
            if args.config:
                job_kwargs[name] = RunConfig.parse(
                    args.model_kind, args.config.read_text()
                )
        elif param_type in (HoldOut, TriggerConfig):
            fields = inspect.signature(param_type).parameters
            job_kwargs[name] = param_type(
                *(getattr(args, f"{name}_{field}") for field in fields)
            )
        else:
            job_kwargs[name] = getattr(args, name)
    return job_kwargs
