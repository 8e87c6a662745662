"""Live metrics and alerts on a stream of typed flights.

The aggregations keep one small state row per carrier or date and use no watermark, so late data is never
dropped. Flights are scored per micro-batch, so there is no limit on tree size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolens.flights.labels import DELAYED, is_late, get_usable_flights
from aerolens.flights.records import FEATURES, flight_date
from aerolens.functions.numbers import nan_to_null
from aerolens.operators.metrics import compute_confusion_counts
from aerolens.runtime.scratch import scratch_path
from aerolens.runtime.session import with_settings
from aerolens.sources.tables import read_table
from aerolens.streaming.batches import BatchFolders, PendingBatch
from aerolens.streaming.replay import replay_table
from aerolens.trees.nodes import get_latest_model
from aerolens.trees.scoring import make_stored_scorer

_CARRIER_SCHEMA = "carrier string, n_flights bigint, avg_delay double, max_delay double, n_late bigint"
_QUALITY_SCHEMA = "flight_date date, tp bigint, fp bigint, fn bigint, tn bigint"
_ALERT_SCHEMA = "_id string, carrier string, origin string, dest string, crsdeptime double, p_delayed double"

STATE_PARTITIONS = 2


def start_carrier_delays(
    flights: DataFrame,
    output: str,
    interval: str | None = None,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Publish each carrier's flight count, mean and maximum delay, and late flight count after every batch.

    ``state_partitions`` cannot change after the first run against ``output``. Every state partition is committed in
    each batch and receives only map-side partial aggregates, so keep the number low unless carrier cardinality is high.
    """
    metrics_df = flights.groupBy("carrier").agg(
        F.count("*").alias("n_flights"),
        F.avg(nan_to_null("depdelay")).alias("avg_delay"),
        F.max(nan_to_null("depdelay")).alias("max_delay"),
        F.count_if(is_late()).alias("n_late"),
    )
    metrics_df = with_settings(
        metrics_df, {"spark.sql.shuffle.partitions": state_partitions}
    )
    return BatchFolders(flights.sparkSession, output).follow(
        metrics_df,
        lambda batch_df, batch: batch.write("figures", batch_df),
        interval,
        output_mode="complete",
    )


def read_carrier_delays(spark: SparkSession, output: str) -> DataFrame:
    """Read the per-carrier delay metrics as of the last committed batch."""
    return _read_latest_metrics(spark, output, _CARRIER_SCHEMA)


def start_model_quality(
    flights: DataFrame, nodes: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Publish confusion matrix counts per flight date for the tree in ``nodes`` after every batch."""
    score = make_stored_scorer(FEATURES, nodes)

    def update_confusion_counts(batch_df: DataFrame, batch: PendingBatch) -> None:
        batch_counts = compute_confusion_counts(
            score(get_usable_flights(batch_df)).withColumn(
                "flight_date", flight_date()
            ),
            ["flight_date"],
        )
        counts = batch.earlier("figures", _QUALITY_SCHEMA, n_batches=1).union(
            batch_counts
        )
        batch.write(
            "figures", counts.groupBy("flight_date").sum().toDF(*counts.columns)
        )

    return BatchFolders(flights.sparkSession, output).follow(
        flights, update_confusion_counts, interval
    )


def read_model_quality(spark: SparkSession, output: str) -> DataFrame:
    """Read the daily confusion matrix counts as of the last committed batch."""
    return _read_latest_metrics(spark, output, _QUALITY_SCHEMA)


def start_delay_alerts(
    flights: DataFrame, nodes: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Append an alert to ``output`` for every flight that the tree in ``nodes`` predicts will be delayed."""
    score = make_stored_scorer(FEATURES, nodes)

    def write_alerts(batch_df: DataFrame, batch: PendingBatch) -> None:
        alerts = score(batch_df).filter(F.col("prediction") == DELAYED)
        batch.write(
            "alerts",
            alerts.select(
                "_id", "carrier", "origin", "dest", "crsdeptime", "p_delayed"
            ),
        )

    return BatchFolders(flights.sparkSession, output).follow(
        flights, write_alerts, interval
    )


def read_delay_alerts(spark: SparkSession, output: str) -> DataFrame:
    """Read all alerts written so far."""
    return BatchFolders(spark, output).read("alerts", _ALERT_SCHEMA)


def stream_carrier_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the training flights and return the per-carrier delay metrics."""
    output = scratch_path(spark, "carriers")
    flights = replay_table(spark, data_dir, "flights_train", ["carrier", "depdelay"])
    start_carrier_delays(flights, output).awaitTermination()
    return read_carrier_delays(spark, output)


def stream_daily_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the holdout set and return daily confusion matrix counts for the latest saved tree."""
    output = scratch_path(spark, "quality")
    flights = replay_table(
        spark, data_dir, "flights_test", ["_id", "depdelay", *FEATURES.columns]
    )
    start_model_quality(
        flights, _read_latest_tree(spark, data_dir), output
    ).awaitTermination()
    return read_model_quality(spark, output)


def stream_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the holdout set and return the delay alerts from the latest saved tree."""
    output = scratch_path(spark, "alerts")
    flights = replay_table(spark, data_dir, "flights_test", ["_id", *FEATURES.columns])
    start_delay_alerts(
        flights, _read_latest_tree(spark, data_dir), output
    ).awaitTermination()
    return read_delay_alerts(spark, output)


def _read_latest_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_model(read_table(spark, data_dir, "saved_trees"))


def _read_latest_metrics(spark: SparkSession, output: str, schema: str) -> DataFrame:
    folders = BatchFolders(spark, output)
    return folders.read("figures", schema, folders.batch_ids()[-1:])
