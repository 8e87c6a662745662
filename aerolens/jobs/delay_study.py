"""End-to-end flight delay study, from raw JSON files to an evaluated model.

The output directory contains these tables, in Parquet unless noted:

=================== ================================================================================
``merged``          training and holdout flights, as CSV with a header
``exploration``     training set statistics, plus mean delay and late flight count per carrier
``longest_delays``  the five training flights with the longest departure delays
``unusable``        lines unusable for modeling, with the reason; counted in ``unusable_counts``
``class_shares``    class distribution (on-time vs. delayed) before and after rebalancing
``category_counts`` distinct value count of each categorical feature after rebalancing
``depth_scores``    cross-validation F1 for each depth and fold
``model``           the best tree with its vocabulary and settings, for ``TreeModel.load``
``tree_text``       the best tree as If/Else text; ``tree_json`` has it as nested JSON (text files)
``features``        the name and importance of each feature slot
``holdout_metrics`` holdout confusion counts, accuracy and weighted F1
``predictions``     each usable holdout flight with its label and prediction
=================== ================================================================================
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.flights.labels import get_usable_flights, unusable_reason
from aerolens.flights.rebalancing import in_random_sample
from aerolens.flights.records import FEATURES, FLIGHT_COLUMNS, HOLDOUT, TRAIN
from aerolens.flights.reports import (
    compute_class_distribution,
    build_exploration_report,
    longest_delays,
    register_flights_view,
)
from aerolens.flights.settings import StudySettings
from aerolens.operators.merging import union_strict
from aerolens.operators.metrics import accuracy, compute_confusion_counts, weighted_f1
from aerolens.operators.profiling import count_distinct_values
from aerolens.runtime.folders import publish, read_parquet_paths, write_table
from aerolens.runtime.scratch import scratch_path, scratch_tables
from aerolens.runtime.session import run_concurrently
from aerolens.runtime.sizing import create_local_dataframe
from aerolens.sources.exports import CSV
from aerolens.sources.flight_json import (
    BLANK,
    UNREADABLE,
    is_record,
    parse_flight_lines,
    read_flights,
)
from aerolens.sources.lines import (
    LINE_POSITION,
    numbered,
    portable_position,
    read_lines,
)
from aerolens.sources.tables import table_path
from aerolens.trees.describing import trace_local_paths, write_descriptions
from aerolens.trees.selection import DepthSelection

_PREDICTION_SCHEMA = (
    "_id string, label double, prediction double, max_depth int, holdout_f1 double"
)


def run_delay_study(
    spark: SparkSession,
    training: str,
    holdout: str,
    output: str,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Run the study on training and holdout JSON Lines files, and return the holdout predictions.

    Lines are parsed once into a scratch table that is deleted when the job ends. Reports run concurrently with
    training, and the holdout set is not evaluated until the model is final. The training files are registered as
    the SQL view ``train_flights``.
    """
    with publish(spark, output) as staging_dir, scratch_tables(spark) as materialize:
        raw_train = read_lines(spark, training, TRAIN)
        with numbered(raw_train) as train, numbered(
            read_lines(spark, holdout, HOLDOUT)
        ) as test:
            lines = materialize(_parse_flight_lines(union_strict(train, test)))
        train, test = (
            lines.filter(F.col("data_set") == name) for name in (TRAIN, HOLDOUT)
        )
        is_sampled = (
            in_random_sample(
                portable_position(raw_train), settings.keep_rate, settings.seed
            )
            & FEATURES.has_numbers()
        )
        run_concurrently(
            spark,
            lambda: _write_model(
                settings.select_tree(get_usable_flights(train).filter(is_sampled)),
                get_usable_flights(test),
                staging_dir,
            ),
            lambda: _write_reports(train, is_sampled, staging_dir),
            lambda: register_flights_view(read_flights(spark, training, TRAIN)),
            lambda: CSV.write(lines.select(*FLIGHT_COLUMNS), f"{staging_dir}/merged"),
            lambda: _quarantine_unusable_lines(lines, staging_dir),
        )
    return read_parquet_paths(spark, [f"{output}/predictions"], _PREDICTION_SCHEMA)


def flight_delay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the delay study on the archived flight lines and return the holdout predictions."""
    archive_path = table_path(data_dir, "flight_lines")
    return run_delay_study(
        spark, archive_path, archive_path, scratch_path(spark, "study")
    )


def _parse_flight_lines(lines: DataFrame) -> DataFrame:
    """Parse numbered lines into flights. Unusable rows get a ``reason`` and retain their raw line."""
    return (
        parse_flight_lines(lines)
        .filter(F.col("status") != BLANK)
        .withColumn(
            "reason", F.when(is_record(), unusable_reason()).otherwise(UNREADABLE)
        )
        .withColumn("raw_line", F.when(F.isnotnull("reason"), F.col("raw_line")))
        .select("data_set", *LINE_POSITION, *FLIGHT_COLUMNS, "reason", "raw_line")
    )


def _quarantine_unusable_lines(lines: DataFrame, output_dir: str) -> None:
    unusable = lines.filter(F.isnotnull("reason")).select(
        "data_set", *LINE_POSITION, "reason", "raw_line"
    )
    counts = (
        write_table(unusable, f"{output_dir}/unusable")
        .groupBy("data_set", "reason")
        .count()
    )
    counts.write.parquet(f"{output_dir}/unusable_counts")


def _write_reports(train: DataFrame, is_sampled: Column, output_dir: str) -> None:
    reports = {
        "exploration": build_exploration_report(train),
        "longest_delays": longest_delays(train),
        "class_shares": compute_class_distribution(train, is_sampled),
        "category_counts": count_distinct_values(
            get_usable_flights(train).filter(is_sampled), FEATURES.categories
        ),
    }
    run_concurrently(train.sparkSession, *_make_parquet_writers(reports, output_dir))


def _write_model(
    selection: DepthSelection, holdout: DataFrame, output_dir: str
) -> None:
    spark = holdout.sparkSession
    model = selection.model
    run_concurrently(
        spark,
        lambda: _evaluate(selection, holdout, output_dir),
        lambda: model.save(f"{output_dir}/model"),
        lambda: write_descriptions(
            trace_local_paths(spark, model.tree.pruned()), output_dir
        ),
        *_make_parquet_writers(
            {
                "depth_scores": selection.scores.coalesce(1),
                "features": model.importances(),
            },
            output_dir,
        ),
    )


def _evaluate(selection: DepthSelection, holdout: DataFrame, output_dir: str) -> None:
    """Score the holdout set once, and write the predictions and metrics.

    Each output row includes the overall F1, so predictions are first materialized in a narrow scratch table.
    """
    spark = holdout.sparkSession
    with scratch_tables(spark) as materialize:
        scored = materialize(
            selection.model.score(holdout).select("_id", "label", "prediction")
        )
        metrics = compute_confusion_counts(scored).withColumns(
            {"accuracy": accuracy(), "weighted_f1": weighted_f1()}
        )
        (metrics_row,) = metrics.collect()
        predictions = scored.withColumns(
            {
                "max_depth": F.lit(selection.max_depth),
                "holdout_f1": F.lit(metrics_row.weighted_f1).cast("double"),
            }
        )
        results = {
            "predictions": predictions,
            "holdout_metrics": create_local_dataframe(
                spark, [metrics_row], metrics.schema
            ),
        }
        run_concurrently(spark, *_make_parquet_writers(results, output_dir))


def _make_parquet_writers(
    tables: Mapping[str, DataFrame], output_dir: str
) -> list[Callable[[], None]]:
    return [
        partial(df.write.parquet, f"{output_dir}/{name}") for name, df in tables.items()
    ]
