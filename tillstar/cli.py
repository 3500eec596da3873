"""Command-line interface: ``python -m tillstar <command> ...`` runs one report, job or stream.

Each command's arguments and help text are derived from the library function of the same name.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType, UnionType
from typing import get_origin

from pyspark.sql import DataFrame

from tillstar.jobs import (
    churn,
    feature_table,
    layouts,
    load,
    metrics_report,
    publish,
    refresh,
    sales_to_churn,
    validation,
)
from tillstar.plans import (
    activity,
    baselines,
    churn_model,
    features,
    key_skew,
    labels,
    metrics,
    quality,
    returns,
    segments,
    stores,
    synthetic,
    training_data,
)
from tillstar.reporting import log
from tillstar.session import start_session
from tillstar.sources.warehouse import TableNotReady
from tillstar.streaming import customers, dashboards, sales
from tillstar.streaming.runner import Pace

_LOAD_JOBS = (sales_to_churn, load, publish, validation)
_JOBS = (*_LOAD_JOBS, metrics_report, feature_table, churn, refresh, layouts)
_STREAMING_JOBS = (sales, dashboards, customers)
_SALES_REPORTS = (metrics, segments, stores, returns, key_skew, quality, synthetic)
_CUSTOMER_REPORTS = (activity, features, labels, training_data, baselines, churn_model)
RETAIL_MODULES = (*_JOBS, *_STREAMING_JOBS, *_SALES_REPORTS, *_CUSTOMER_REPORTS)


def discover_commands(
    modules: Sequence[ModuleType] = RETAIL_MODULES,
) -> list[Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules`` that take a ``source`` or ``target``."""
    return [
        function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and {"source", "target"} & inspect.signature(function).parameters.keys()
    ]


def build_parser(
    modules: Sequence[ModuleType] = RETAIL_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per function from ``discover_commands``."""
    parser = argparse.ArgumentParser(
        "tillstar", description="Retail sales analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in discover_commands(modules):
        docstring = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            function.__name__.replace("_", "-"),
            help=docstring.splitlines()[0].replace("%", "%%"),
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--output", help="write the result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print (default: 20)"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = RETAIL_MODULES
) -> None:
    """Run the selected command with logging enabled, then print or write its result."""
    kwargs = vars(build_parser(modules).parse_args(argv))
    function = kwargs.pop("function")
    rows_to_show = kwargs.pop("show")
    output_path = kwargs.pop("output", None)
    trigger_options = {
        name: kwargs.pop(name) for name in vars(Pace()) if name in kwargs
    }
    if trigger_options:
        kwargs["pace"] = Pace(**trigger_options)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = start_session(f"tillstar {function.__name__}")
    try:
        result = function(spark, **kwargs)
    except (ValueError, FileExistsError, TableNotReady) as exc:
        raise SystemExit(f"tillstar: {exc}") from exc
    if output_path:
        result.write.parquet(output_path)
        result = spark.read.parquet(output_path)
    if rows_to_show:
        result.show(rows_to_show, truncate=60)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type = parameter.annotation
    if parameter.name == "source":
        parser.add_argument(
            flag, required=True, help="input folder or catalog:<database>"
        )
    elif parameter.name == "target":
        parser.add_argument(
            flag, required=True, help="warehouse folder or catalog:<database>"
        )
    elif arg_type is Pace:
        parser.add_argument(
            "--files-per-batch", type=int, help="take up at most so many at once"
        )
        parser.add_argument(
            "--interval", help='keep running, with a batch every e.g. "5 minutes"'
        )
    elif arg_type is bool:
        parser.add_argument(flag, action="store_true")
    elif get_origin(arg_type) is Sequence:
        parser.add_argument(flag, nargs="+", type=arg_type.__args__[0])
    else:
        arg_type = arg_type.__args__[0] if isinstance(arg_type, UnionType) else arg_type
        required = parameter.default is parameter.empty
        parser.add_argument(
            flag,
            type=date.fromisoformat if arg_type is date else arg_type,
            required=required,
            help=None if required else f"default: {parameter.default}",
        )
