"""Run any job by name. A job's parameters are its options."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from clickrank import plans, streaming
from clickrank.session import build_session

_JOB_PARAMETERS = ["spark", "data_dir"]


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the job packages whose first parameters are ``(spark, data_dir)``."""
    modules = [
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == _JOB_PARAMETERS
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickrank", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="folder of the input tables")
        command.add_argument(
            "--output",
            help="new folder for the result as Parquet; without it, some rows are shown",
        )
        for parameter in list(inspect.signature(job).parameters.values())[
            len(_JOB_PARAMETERS) :
        ]:
            _add_option(command, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("clickrank").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    value_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    if parameter.default is parameter.empty:
        command.add_argument(flag, type=value_type, required=True)
    else:
        command.add_argument(
            flag,
            type=value_type,
            default=parameter.default,
            help="default: %(default)s",
        )
