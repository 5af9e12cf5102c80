"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from stationcast.functions.times import PERIODS
from stationcast.ml.catalog import MODEL_KINDS
from stationcast.ml.fitting import SCALERS
from stationcast.operators.cleaning import RATE_MODES, CleaningRules
from stationcast.operators.splitting import SplitRules
from stationcast.plans import (
    forecast,
    ingest,
    models,
    prepare,
    refresh,
    screen,
    workflows,
)
from stationcast.session import build_session
from stationcast.streaming import features as live_features
from stationcast.streaming import ingest as live_ingest
from stationcast.streaming import monitors
from stationcast.streaming.feeds import StreamOptions

JOBS: dict[str, Callable] = {
    "extract": ingest.extract,
    "load": ingest.load,
    "load-deliveries": ingest.load_deliveries,
    "audit-files": ingest.audit_files,
    "validate": screen.validate,
    "chart-station-counts": screen.chart_station_counts,
    "chart-gaps": screen.chart_gaps,
    "drop-sparse-stations": screen.drop_sparse_stations,
    "clean": prepare.clean_table,
    "clean-files": prepare.clean_files,
    "split": prepare.split,
    "interpolate-and-split": prepare.interpolate_and_split,
    "refresh": refresh.refresh,
    "train": models.train,
    "train-reduced": models.train_reduced,
    "evaluate": models.evaluate,
    "sweep": models.sweep,
    "sweep-models": models.sweep_models,
    "compare-scalings": models.compare_scalings,
    "forecast": forecast.forecast,
    "fit": models.fit,
    "score": models.score,
    "prepare-delivery": workflows.prepare_delivery,
    "predict-from-reports": workflows.predict_from_reports,
    "compare-models": workflows.compare_models,
    "stream-files": live_ingest.load_files,
    "stream-decode": live_ingest.decode_reports,
    "stream-current": live_ingest.keep_current_reports,
    "stream-quality": monitors.watch_quality,
    "stream-runs": monitors.track_runs,
    "stream-errors": monitors.watch_errors,
    "stream-rates": live_features.compute_rates,
    "stream-score": live_features.score_features,
    "stream-predict": live_features.predict_from_feed,
}

# A job accepts the options whose names match its parameters or the fields of its rule objects.
OPTIONS: dict[str, dict] = {
    "source": {"help": "location of the input"},
    "sources": {"nargs": "+", "help": "folders, path patterns or files"},
    "train_source": {"help": "location of the train table"},
    "test_source": {"help": "location of the test table"},
    "model_source": {"help": "location of a saved model"},
    "output": {"help": "folder for the job's tables and report"},
    "packed": {"action": "store_true", "help": "the files are rows of a Parquet table"},
    "load_name": {"help": "name of this load; a load is merged only once"},
    "station_quantile": {
        "type": float,
        "help": "remove stations up to this quantile of size",
    },
    "gap_quantile": {
        "type": float,
        "help": "drop reports after gaps above this quantile",
    },
    "rank_error": {
        "type": float,
        "help": "estimate the trim within this share; 0 is exact",
    },
    "interpolate": {
        "action": "store_true",
        "help": "fill missing measures linearly in time",
    },
    "rates": {
        "choices": list(RATE_MODES),
        "help": "how temperature rates are measured",
    },
    "max_block_rows": {
        "type": int,
        "help": "most rows of a station that are sorted together",
    },
    "lower_quantile": {"type": float, "help": "trim temperatures below this quantile"},
    "upper_quantile": {"type": float, "help": "trim temperatures above this quantile"},
    "train_share": {"type": float, "help": "share of the time span that goes to train"},
    "trim_on_train": {
        "action": "store_true",
        "help": "learn the trim from train rows alone",
    },
    "model_name": {"choices": list(MODEL_KINDS), "help": "model kind"},
    "model_names": {"choices": list(MODEL_KINDS), "nargs": "+", "help": "model kinds"},
    "sample_fraction": {
        "type": float,
        "help": "share of the train rows used in the search",
    },
    "n_folds": {"type": int, "help": "number of time-ordered folds"},
    "inputs": {"nargs": "+", "help": "the columns that the model sees"},
    "settings": {
        "type": json.loads,
        "help": 'settings to override, such as {"depth": 6}',
    },
    "grid": {
        "type": json.loads,
        "help": 'candidates, such as [{"depth": 3}, {"depth": 5}]',
    },
    "values": {
        "type": json.loads,
        "help": 'settings to sweep, such as {"depth": [3, 5]}',
    },
    "values_by_model": {
        "type": json.loads,
        "help": 'sweeps, such as {"rf": {"depth": [3, 5]}}',
    },
    "scaling": {"choices": list(SCALERS), "help": "how the model scales its inputs"},
    "scalings": {
        "choices": list(SCALERS),
        "nargs": "+",
        "help": "the scalings to compare",
    },
    "horizons": {"type": int, "nargs": "+", "help": "hours ahead to forecast"},
    "every": {
        "help": "time between batches, such as '1 minute'; without it, stop when caught up"
    },
    "files_per_batch": {"type": int, "help": "most files in one batch"},
    "period": {
        "choices": PERIODS,
        "help": "span of one partition in tables that are merged into",
    },
    "station_buckets": {"type": int, "help": "partitions per period in those tables"},
    "max_gap_minutes": {"type": int, "help": "longest gap that is still accepted"},
    "days": {"type": int, "help": "length of the sliding period"},
}
RULE_TYPES = (CleaningRules, SplitRules, StreamOptions)


def _option_names(parameter: inspect.Parameter) -> list[str]:
    is_rules = parameter.annotation in RULE_TYPES
    names = (
        [field.name for field in fields(parameter.annotation)]
        if is_rules
        else [parameter.name]
    )
    return [name for name in names if name in OPTIONS]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Omitted options fall back to the job's defaults."""
    parser = argparse.ArgumentParser(prog="stationcast", description=__doc__)
    commands = parser.add_subparsers(dest="job", required=True, metavar="job")
    for command_name, job in JOBS.items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            command_name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        options = {
            name: parameter.default is parameter.empty
            for parameter in inspect.signature(job).parameters.values()
            for name in _option_names(parameter)
        }
        for name, required in options.items():
            command.add_argument(
                f"--{name.replace('_', '-')}", required=required, **OPTIONS[name]
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the job selected by `args`. Streaming jobs block until the query terminates."""
    job = JOBS[args.job]
    job_kwargs = {}
    for parameter in inspect.signature(job).parameters.values():
        values = {
            name: getattr(args, name)
            for name in _option_names(parameter)
            if name in args
        }
        is_rules = parameter.annotation in RULE_TYPES
        job_kwargs |= (
            {parameter.name: parameter.annotation(**values)} if is_rules else values
        )
    result = job(spark, **job_kwargs)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, start a session and run the job, logging its reports."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("stationcast").setLevel(logging.INFO)
    run(build_session(f"stationcast {args.job}"), args)
