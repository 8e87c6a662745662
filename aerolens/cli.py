"""Command-line interface: ``python -m aerolens JOB ...``. Exits with 0 on success and 1 on failure."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import partial

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from aerolens.flights.records import FEATURES, FLIGHT_SCHEMA, HOLDOUT, TRAIN
from aerolens.flights.reports import SQL_VIEW, register_flights_view
from aerolens.flights.settings import StudySettings
from aerolens.jobs.delay_rules import run_delay_rules
from aerolens.jobs.delay_study import run_delay_study
from aerolens.jobs.exploration import run_exploration
from aerolens.jobs.loading import run_quarantine_load, run_strict_load
from aerolens.jobs.logistic_baseline import REG_PARAM, run_logistic_baseline
from aerolens.jobs.merge_export import run_merge_export
from aerolens.jobs.photo_join import run_incremental_photo_join, run_photo_join
from aerolens.jobs.training_set import run_training_set
from aerolens.jobs.tuning import TuningGrid, run_tuning
from aerolens.photos.records import PHOTO_SCHEMA, TIME_SCHEMA
from aerolens.plans import (
    delays,
    encodings,
    photos,
    profiles,
    samples,
    saved_trees,
    scans,
    training,
)
from aerolens.runtime.folders import publish
from aerolens.runtime.session import build_session
from aerolens.sources.arrivals import read_parquet_stream
from aerolens.sources.flight_json import read_flights
from aerolens.sources.lines import stream_lines
from aerolens.sources.tables import read_typed_flights
from aerolens.streaming.ingest import start_ingest
from aerolens.streaming.monitoring import (
    start_carrier_delays,
    start_delay_alerts,
    start_model_quality,
)
from aerolens.streaming.photo_joins import start_photo_join
from aerolens.streaming.tree_refresh import start_tree_refresh
from aerolens.streaming.upsert import start_upsert
from aerolens.trees.model import TreeModel
from aerolens.trees.nodes import NODE_SCHEMA, get_latest_model

_PATH_OPTIONS = {
    "training": "JSON-lines files of the training flights",
    "holdout": "JSON-lines files of the hold-out flights",
    "source": "JSON-lines flight files",
    "flights": "Parquet table of typed flights",
    "holdout_flights": "Parquet table of typed hold-out flights",
    "model": "folder of a saved model",
    "nodes": "Parquet node table, of which the newest tree is used",
    "photos": "comma-separated photo files",
    "times": "comma-separated creation-time files",
    "photo_table": "Parquet table of typed photos",
    "time_table": "Parquet table of typed creation times",
    "data_dir": "folder of Parquet tables",
    "output": "folder to write",
}

# Argument type and help text for each training setting.
_SETTING_OPTIONS = {
    "seed": (int, "seed of the sample of on-time flights"),
    "keep_rate": (float, "share of the on-time flights to learn from"),
    "keep_pcts": (int, "percentages of the on-time flights to try"),
    "max_bins": (
        int,
        "a number with more values is split only between this many quantile bins",
    ),
    "bin_limits": (int, "bin limits to try"),
    "depths": (int, "tree depths to try"),
    "n_folds": (int, "cross-validation folds"),
}

_REPORTS = {
    name: function
    for module in (
        delays,
        encodings,
        photos,
        profiles,
        samples,
        saved_trees,
        scans,
        training,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_AddJob = Callable[[str, Callable, str, str], argparse.ArgumentParser]


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected job and return the exit code."""
    args = vars(_build_parser().parse_args(argv))
    name, run = args.pop("job"), args.pop("run")
    try:
        run(
            SparkSession.getActiveSession() or build_session(f"aerolens {name}"), **args
        )
    except (OSError, ValueError, PySparkException, Py4JError) as error:
        print(f"{name} failed: {error}", file=sys.stderr)
        return 1
    print(f"{name} wrote {args['output']}")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="aerolens", description="Flight-delay analysis and photo joins on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add_job(
        name: str, run: Callable, inputs: str, help_text: str
    ) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(name, help=help_text, description=help_text)
        for path_arg in (*inputs.split(), "output"):
            job_parser.add_argument(path_arg, help=_PATH_OPTIONS[path_arg])
        job_parser.set_defaults(run=run)
        return job_parser

    _add_batch_jobs(add_job)
    _add_streaming_jobs(add_job)
    return parser


def _add_batch_jobs(add: _AddJob) -> None:
    study = add(
        "delay-study",
        run_delay_study,
        "training holdout",
        "export, explore, train and evaluate in one run",
    )
    _add_settings_options(study, StudySettings)
    export = add(
        "merge-export",
        run_merge_export,
        "training holdout",
        "merge both flight sets into CSV files",
    )
    export.add_argument(
        "--overwrite",
        action="store_true",
        help="replace the output, keeping the old one beside it",
    )
    add(
        "explore",
        _make_parquet_job(run_exploration),
        "training",
        "report statistics, delays by carrier and class shares",
    )
    sql = add(
        "sql",
        _make_parquet_job(_ask),
        "training",
        f"run a SQL query on the flights, which it finds as {SQL_VIEW}",
    )
    sql.add_argument("--query", required=True, help="the SQL text")
    for load_parser in (
        add(
            "load",
            run_quarantine_load,
            "source",
            "load sound lines and quarantine malformed ones",
        ),
        add(
            "strict-load",
            run_strict_load,
            "source",
            "load only the files without a malformed line",
        ),
    ):
        _add_data_set_option(load_parser)
    add(
        "training-set",
        run_training_set,
        "flights",
        "label, rebalance and encode flights as feature vectors",
    )
    rules = add(
        "delay-rules",
        run_delay_rules,
        "flights",
        "learn readable rules for which flights will be delayed",
    )
    _add_settings_options(rules, StudySettings)
    _add_settings_options(
        add(
            "tune",
            run_tuning,
            "flights",
            "find the best keep rate, bin limit and depth",
        ),
        TuningGrid,
    )
    baseline = add(
        "baseline",
        run_logistic_baseline,
        "flights holdout_flights",
        "fit a logistic model on ML vectors",
    )
    baseline.add_argument(
        "--penalty",
        type=float,
        default=REG_PARAM,
        help="weight of the squared coefficients",
    )
    add(
        "score",
        _make_parquet_job(_score),
        "model flights",
        "predict delays with a saved model",
    )
    add(
        "photo-join",
        run_photo_join,
        "photos times",
        "join photos to creation times as tab-separated files",
    )
    add(
        "photo-join-update",
        run_incremental_photo_join,
        "photos times",
        "add the pairs of newly arrived files",
    )
    report = add(
        "report",
        _make_parquet_job(_report),
        "data_dir",
        "write the result of one of the ready-made queries",
    )
    report.add_argument(
        "--name",
        required=True,
        choices=_REPORTS,
        metavar="NAME",
        help="one of %(choices)s",
    )


def _add_streaming_jobs(add: _AddJob) -> None:
    raw_line_jobs = [
        add(
            "ingest",
            partial(_follow_lines, start_ingest),
            "source",
            "stream flight files into a typed table",
        ),
        add(
            "upsert",
            partial(_follow_lines, start_upsert),
            "source",
            "keep the latest record of every flight",
        ),
        add(
            "refresh",
            partial(_follow_lines, start_tree_refresh),
            "source",
            "score flights and retrain as they come",
        ),
    ]
    monitoring_jobs = [
        add(
            "carrier-delays",
            _follow_carriers,
            "flights",
            "keep every carrier's delay figures current",
        ),
        add(
            "alerts",
            partial(_follow_scores, start_delay_alerts),
            "flights nodes",
            "warn of expected delays",
        ),
        add(
            "model-quality",
            partial(_follow_scores, start_model_quality),
            "flights nodes",
            "track hits and misses",
        ),
    ]
    join = add(
        "photo-stream",
        _follow_photos,
        "photo_table time_table",
        "join typed photos and times as they come",
    )
    join.add_argument(
        "--patience", type=int, help="give up on a row after this many batches"
    )
    for job_parser in raw_line_jobs:
        _add_data_set_option(job_parser)
    for job_parser in (*raw_line_jobs, *monitoring_jobs, join):
        job_parser.add_argument(
            "--interval",
            help="keep running, with a batch this often, such as '5 minutes'",
        )


def _add_settings_options(parser: argparse.ArgumentParser, settings_cls: type) -> None:
    """Add an option per field of the ``settings_cls`` dataclass. The job receives an instance after its paths."""
    run = parser.get_default("run")
    for field in fields(settings_cls):
        arg_type, help_text = _SETTING_OPTIONS[field.name]
        flag = "--" + field.name.replace("_", "-")
        nargs = "+" if isinstance(field.default, tuple) else None
        parser.add_argument(
            flag,
            type=arg_type,
            nargs=nargs,
            default=field.default,
            help=f"{help_text} (%(default)s)",
        )

    def run_with_settings(spark: SparkSession, **kwargs: object) -> None:
        settings = settings_cls(
            **{field.name: kwargs.pop(field.name) for field in fields(settings_cls)}
        )
        run(spark, *kwargs.values(), settings)

    parser.set_defaults(run=run_with_settings)


def _add_data_set_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--data-set",
        choices=(TRAIN, HOLDOUT),
        help="the flight set that the files belong to",
    )


def _make_parquet_job(query: Callable[..., DataFrame]) -> Callable:
    """Wrap ``query`` in a job that writes its result to ``output`` as Parquet."""

    def run(spark: SparkSession, output: str, **kwargs: str) -> None:
        with publish(spark, output) as staging_dir:
            query(spark, **kwargs).write.parquet(staging_dir)

    return run


def _ask(spark: SparkSession, training: str, query: str) -> DataFrame:
    register_flights_view(read_flights(spark, training, TRAIN))
    return spark.sql(query)


def _score(spark: SparkSession, model: str, flights: str) -> DataFrame:
    return TreeModel.load(spark, model, FEATURES).score(
        read_typed_flights(spark, flights)
    )


def _report(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _REPORTS[name](spark, data_dir)


def _follow_lines(
    start: Callable,
    spark: SparkSession,
    source: str,
    data_set: str | None,
    **options: str,
) -> None:
    start(stream_lines(spark, source, data_set), **options).awaitTermination()


def _follow_carriers(spark: SparkSession, flights: str, **options: str) -> None:
    start_carrier_delays(
        read_parquet_stream(spark, flights, FLIGHT_SCHEMA), **options
    ).awaitTermination()


def _follow_scores(
    start: Callable, spark: SparkSession, flights: str, nodes: str, **options: str
) -> None:
    tree = get_latest_model(spark.read.schema(NODE_SCHEMA).parquet(nodes))
    start(
        read_parquet_stream(spark, flights, FLIGHT_SCHEMA), tree, **options
    ).awaitTermination()


def _follow_photos(
    spark: SparkSession, photo_table: str, time_table: str, **options: str | int
) -> None:
    photo_stream = read_parquet_stream(spark, photo_table, PHOTO_SCHEMA)
    time_stream = read_parquet_stream(spark, time_table, TIME_SCHEMA)
    start_photo_join(photo_stream, time_stream, **options).awaitTermination()
