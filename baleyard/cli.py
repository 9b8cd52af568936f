"""Run any job from the command line: ``python -m baleyard <job> <data_dir> [options]``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from baleyard import plans, streaming
from baleyard.session import build_session
from baleyard.workspace import scratch_scope

_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    str | None: {},
    int: {"type": int},
    tuple[str, ...]: {"nargs": "+"},
    tuple[int, ...]: {"type": int, "nargs": "+"},
}


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions that take ``spark`` and ``data_dir`` and return a DataFrame.

    Searches ``modules``, defaulting to every module in ``baleyard.plans`` and ``baleyard.streaming``.
    """
    modules = modules or [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation is DataFrame
    }


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its arguments from the job's signature."""
    parser = argparse.ArgumentParser(prog="baleyard")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in sorted(discover_jobs(*modules).items()):
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        for parameter in inspect.signature(job).parameters.values():
            if (kwargs := _ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation)) is None:
                continue
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **kwargs)
            else:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(flag, default=parameter.default, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    options = vars(_build_parser(modules).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig()
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        result_df = job(spark, **options)
        if output_path:
            result_df.write.parquet(output_path)
        else:
            result_df.show(truncate=60)
