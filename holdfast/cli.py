"""Command-line interface: ``python -m holdfast JOB ...`` runs a job and previews its output."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from holdfast.errors import HoldfastError
from holdfast.functions.decisions import Costs
from holdfast.models.classifiers import Boosting
from holdfast.models.validation import Training
from holdfast.plans import (
    dashboard,
    deliveries,
    experiments,
    follow_up,
    metrics,
    predictions,
    preparation,
    profiling,
    retention,
    stored_model,
    thresholds,
    training,
)
from holdfast.session import build_session
from holdfast.streaming import backtests, customers, rescores
from holdfast.streaming.runner import Pace

_JOB_MODULES = (
    training,
    experiments,
    deliveries,
    profiling,
    preparation,
    metrics,
    thresholds,
    stored_model,
    predictions,
    dashboard,
    retention,
    follow_up,
    customers,
    rescores,
    backtests,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``modules`` whose first parameter is ``spark``, by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        name = parameter.name
        if parameter.default is parameter.empty:
            subparser.add_argument(name)
        if name == "output_dir":
            subparser.add_argument(
                "--output-dir", help="default: a new folder in shared storage"
            )
        if name == "model_dir" and parameter.default is None:
            subparser.add_argument(
                "--model-dir", help="default: the model among the input tables"
            )
        if name == "multi_line":
            subparser.add_argument(
                "--multi-line", action="store_true", help="line breaks in quotes"
            )
        if name == "schema":
            subparser.add_argument(
                "--schema", help="of the labelled extract, e.g. 'age int, ...'"
            )
        if name == "threshold":
            subparser.add_argument("--threshold", type=float, default=parameter.default)
        if name in ("costs", "training"):
            subparser.add_argument(
                "--missed-churner-cost", type=int, default=Costs.missed_churner
            )
            subparser.add_argument(
                "--needless-offer-cost", type=int, default=Costs.needless_offer
            )
        if name == "training":
            subparser.add_argument("--trees", type=int, default=Boosting.trees)
            subparser.add_argument("--max-depth", type=int, default=Boosting.max_depth)
            subparser.add_argument(
                "--learning-rate", type=float, default=Boosting.learning_rate
            )
            subparser.add_argument("--folds", type=int, default=Training.folds)
            subparser.add_argument("--seed", type=int, default=Training.seed)
            subparser.add_argument(
                "--parallel-fits", type=int, default=Training.parallel_fits
            )
        if name == "pace":
            subparser.add_argument(
                "--every", help="keep running at this interval, e.g. '1 minute'"
            )
            subparser.add_argument(
                "--files-per-batch", type=int, default=Pace.files_per_batch
            )
    subparser.add_argument(
        "--save-to", metavar="PATH", help="a new folder for the result as Parquet"
    )
    subparser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )


def _resolve_argument(name: str, args: argparse.Namespace) -> object:
    """Resolve a job parameter's value from the parsed CLI arguments."""
    if name == "costs":
        return Costs(args.missed_churner_cost, args.needless_offer_cost)
    if name == "training":
        gbt_config = Boosting(args.trees, args.max_depth, args.learning_rate, args.seed)
        costs = _resolve_argument("costs", args)
        return Training(
            gbt_config, args.folds, args.seed, costs, parallel_fits=args.parallel_fits
        )
    if name == "pace":
        return Pace(args.files_per_batch, args.every)
    return getattr(args, name)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _JOB_MODULES
) -> int:
    parser = argparse.ArgumentParser("holdfast", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _add_job_arguments(subparser, job)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    _, *param_names = inspect.signature(args.job).parameters
    try:
        result_df = args.job(
            build_session(),
            **{name: _resolve_argument(name, args) for name in param_names},
        )
    except HoldfastError as error:
        print(f"holdfast: {error}", file=sys.stderr)
        return 1
    if args.save_to:
        result_df.write.parquet(args.save_to)
        result_df = result_df.sparkSession.read.parquet(args.save_to)
    if args.show:
        result_df.show(args.show, truncate=40)
    return 0
