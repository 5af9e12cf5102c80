"""CLI for corpus jobs: `python -m stationcast.llm <job> --source ... --output ...`."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, is_dataclass, replace
from typing import Any

from pyspark.sql import SparkSession

from stationcast.llm.decontamination import drop_contaminated, find_overlaps
from stationcast.llm.derivatives import build_derivatives
from stationcast.llm.flow import even_capacities
from stationcast.llm.lines import drop_shared_lines
from stationcast.llm.near_copies import drop_near_copies, group_near_copies
from stationcast.llm.personal_data import find_personal_data, mask_personal_data
from stationcast.llm.quality import drop_low_quality, judge_quality
from stationcast.llm.repeats import find_repeats, remove_repeats
from stationcast.llm.sharding import MANIFEST, adopt_layout, open_layout, reshard
from stationcast.llm.tokenizing import decode_documents, encode_documents
from stationcast.llm.urls import Rule, drop_blocked_urls, judge_urls
from stationcast.session import build_session
from stationcast.sources.files import exists

# These jobs read the Parquet table at `--source` and write their result to `--output`.
TABLE_JOBS: dict[str, Callable] = {
    "judge-quality": judge_quality,
    "drop-low-quality": drop_low_quality,
    "judge-urls": judge_urls,
    "drop-blocked-urls": drop_blocked_urls,
    "drop-shared-lines": drop_shared_lines,
    "find-repeats": find_repeats,
    "remove-repeats": remove_repeats,
    "group-near-copies": group_near_copies,
    "drop-near-copies": drop_near_copies,
    "find-overlaps": find_overlaps,
    "drop-contaminated": drop_contaminated,
    "find-personal-data": find_personal_data,
    "mask-personal-data": mask_personal_data,
    "encode": encode_documents,
    "decode": decode_documents,
}


def reshard_evenly(
    spark: SparkSession, source: str, output: str, n_shards: int
) -> None:
    """Rebalance `source` into `n_shards` equally sized shards, minimizing the bytes moved.

    `source` is a previous output of this job, or a Parquet table partitioned as `shard=<number>`.
    """
    has_manifest = exists(spark, f"{source}/{MANIFEST}")
    layout = open_layout(spark, source) if has_manifest else adopt_layout(spark, source)
    reshard(spark, layout, even_capacities(layout.sizes().total(), n_shards), output)


FOLDER_JOBS: dict[str, Callable] = {
    "derive": build_derivatives,
    "reshard": reshard_evenly,
}

# A job accepts the options whose names match its parameters, excluding settings dataclasses.
OPTIONS: dict[str, dict] = {
    "source": {"help": "location of the input"},
    "output": {"help": "a location that doesn't exist yet"},
    "benchmark": {"help": "location of the table of benchmark items"},
    "labelled": {
        "help": "location of a table of url and verdict (allow or block) to learn from"
    },
    "model_path": {"help": "a SentencePiece model file on this machine"},
    "n_shards": {"type": int, "help": "number of shards to end up with"},
    "rules": {
        "type": Rule.parse,
        "nargs": "+",
        "help": "rules such as block:example.org/ads/",
    },
}
TABLE_OPTIONS = ("benchmark", "labelled")


def default_settings(job: Callable) -> dict[str, Any]:
    """Return the defaults of the job's settings dataclass, or else of its numeric and bool args."""
    defaults = {
        name: param.default for name, param in inspect.signature(job).parameters.items()
    }
    scalars = {
        name: value
        for name, value in defaults.items()
        if isinstance(value, int | float)
    }
    return next(map(asdict, filter(is_dataclass, defaults.values())), scalars)


def _build_job_kwargs(job: Callable, settings: Mapping[str, Any]) -> dict[str, Any]:
    """Convert `settings` to keyword arguments for `job`, rejecting unknown keys."""
    if unknown := settings.keys() - default_settings(job).keys():
        raise ValueError(f"the job has no setting {', '.join(sorted(unknown))}")
    for name, parameter in inspect.signature(job).parameters.items():
        if is_dataclass(parameter.default):
            return {name: replace(parameter.default, **settings)}
    return dict(settings)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Omitted options keep their defaults."""
    parser = argparse.ArgumentParser(
        prog="python -m stationcast.llm", description=__doc__
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in (TABLE_JOBS | FOLDER_JOBS).items():
        description = inspect.getdoc(job)
        command = commands.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        options = {"source": True, "output": True} | {
            option: parameter.default is parameter.empty
            for option, parameter in inspect.signature(job).parameters.items()
            if option in OPTIONS and not is_dataclass(parameter.default)
        }
        for option, required in options.items():
            flag = f"--{option.replace('_', '-')}"
            command.add_argument(flag, required=required, **OPTIONS[option])
        if defaults := default_settings(job):
            help_text = f"JSON that changes some of {json.dumps(defaults)}"
            command.add_argument("--settings", type=json.loads, help=help_text)
    return parser


def run(spark: SparkSession, job: str, source: str, output: str, **options) -> None:
    """Run the named job on `source` and write its result to `output`."""
    if job in FOLDER_JOBS:
        FOLDER_JOBS[job](spark, source, output, **options)
        return
    options |= _build_job_kwargs(TABLE_JOBS[job], options.pop("settings", {}))
    options |= {
        name: spark.read.parquet(options[name])
        for name in options.keys() & TABLE_OPTIONS
    }
    TABLE_JOBS[job](spark.read.parquet(source), **options).write.parquet(output)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, start a session and run the job."""
    args = build_parser().parse_args(argv)
    run(build_session(f"stationcast {args.job}"), **vars(args))


if __name__ == "__main__":
    main()
