"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import typing
from collections.abc import Callable, Mapping, Sequence

from hazecast.catalog import discover_jobs
from hazecast.session import local_session_builder, session_builder
from hazecast.sources.results import store

_MAX_DISPLAY_ROWS = 40


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    """Build a parser for the selected ``job``, its arguments and the common options."""
    parser = argparse.ArgumentParser(
        prog="hazecast", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or discover_jobs()).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_kwargs(parameter),
            )
        subparser.add_argument(
            "--result",
            help="store the result as Parquet here instead of printing its first rows",
        )
        subparser.add_argument(
            "--local-cores",
            type=int,
            help="run on this machine with settings that suit it",
        )
        subparser.add_argument(
            "--scratch",
            help="a folder that all executors share; default: spark.checkpoint.dir",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the job named on the command line. ``jobs`` defaults to ``discover_jobs()``."""
    args = vars(build_parser(jobs).parse_args(argv))
    job, output_path, cores, scratch = map(
        args.pop, ("job", "result", "local_cores", "scratch")
    )
    app_name = f"hazecast {job.__name__}"
    builder = (
        local_session_builder(app_name, cores) if cores else session_builder(app_name)
    )
    if scratch:
        builder.config("spark.checkpoint.dir", scratch)
    result_df = job(builder.getOrCreate(), **args)
    if output_path:
        store(result_df, output_path)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=40)


def _get_argument_kwargs(parameter: inspect.Parameter) -> dict:
    arg_type, *_ = typing.get_args(parameter.annotation) or (parameter.annotation,)
    if arg_type is bool:
        return {"action": "store_true"}
    if parameter.default is parameter.empty:
        return {"type": arg_type, "required": True}
    return {
        "type": arg_type,
        "default": parameter.default,
        "help": "default: %(default)s",
    }
