"""Standard reports on a flights table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.flights.labels import DELAYED, ON_TIME, delay_label, is_late
from aerolens.functions.columns import explode_rows
from aerolens.functions.numbers import is_known, nan_to_null, percent
from aerolens.operators.ranking import filter_top_k_candidates, get_top_k
from aerolens.runtime.sizing import create_local_dataframe

# Temp view name for the training flights, and the columns included in summary statistics.
SQL_VIEW = "train_flights"
SUMMARY_COLUMNS = ("dist", "crselapsedtime", "depdelay", "arrdelay")

_STATISTICS = {
    "count": F.count,
    "mean": F.avg,
    "stddev": F.stddev_samp,
    "min": F.min,
    "max": F.max,
}


def register_flights_view(flights: DataFrame) -> None:
    """Register the flights, without ``_id``, as the temp view ``train_flights``."""
    flights.drop("_id").createOrReplaceTempView(SQL_VIEW)


def rank_delays(
    flights: DataFrame, tiebreakers: Sequence[str], k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` flights by non-missing departure delay, ordering ties by ``tiebreakers``, nulls last."""
    order = [F.desc("depdelay"), *map(F.asc_nulls_last, tiebreakers)]
    valid_df = flights.filter(is_known("depdelay"))
    return get_top_k(
        filter_top_k_candidates(valid_df, "depdelay", k, per) if per else valid_df,
        order,
        k,
        per,
    )


def longest_delays(flights: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` flights with the longest departure delays, with their 1-based rank in ``place``."""
    ranked = rank_delays(
        flights, ("carrier", "origin", "dest", "crsdephour", "dist", "dofw"), k
    )
    return ranked.select(
        "place", "carrier", "origin", "dest", "depdelay", "crsdephour", "dist", "dofw"
    )


def compute_mean_delays(flights: DataFrame) -> DataFrame:
    """Compute the mean departure delay per carrier."""
    return flights.groupBy("carrier").agg(
        F.avg(nan_to_null("depdelay")).alias("avg_delay")
    )


def count_late_departures(flights: DataFrame) -> DataFrame:
    """Count late departures per carrier, omitting carriers with none."""
    return (
        flights.filter(is_late())
        .groupBy("carrier")
        .agg(F.count("*").alias("count_depdelay"))
    )


def compute_class_distribution(flights: DataFrame, is_sampled: Column) -> DataFrame:
    """Compute the count ``n`` and percentage of each class before and after rebalancing, in a single pass.

    ``is_sampled`` may reference ``label`` and must exclude unlabelled flights, which are reported as their own
    class in the ``before`` stage.
    """
    stages = {
        "before": (F.lit(True), (ON_TIME, DELAYED, None)),
        "after": (F.col("kept"), (ON_TIME, DELAYED)),
    }
    counts = [
        {
            "stage": stage,
            "delayed": F.lit(label).cast("double"),
            "n": F.count_if(in_stage & F.col("label").eqNullSafe(label)),
            "all": F.count_if(in_stage),
        }
        for stage, (in_stage, classes) in stages.items()
        for label in classes
    ]
    totals = (
        flights.withColumn("label", delay_label())
        .withColumn("kept", is_sampled)
        .agg(explode_rows(counts))
    )
    return totals.select("stage", "delayed", "n", percent("n", "all").alias("pct"))


def build_exploration_report(flights: DataFrame) -> DataFrame:
    """Build the exploratory report with one metric per row: ``section``, ``item`` and ``amount``.

    Uses two scans: one for the longest delays, and a rollup by carrier for all other metrics.
    """
    numeric_cols = [nan_to_null(column).alias(column) for column in SUMMARY_COLUMNS]
    df = flights.select(
        F.lit(1).alias("flight"), "carrier", *numeric_cols, delay_label().alias("label")
    )
    # Add an all-null row so the rollup emits totals even for empty input. The aggregates ignore it.
    df = df.union(
        create_local_dataframe(
            flights.sparkSession, [[None] * len(df.columns)], df.schema.toNullable()
        )
    )
    n_rows = F.count("flight")
    n_late = F.count_if(is_late())
    carrier = F.col("carrier")
    totals = [
        _metric_struct("rows", None, n_rows),
        *(
            _metric_struct(name, column, agg(column))
            for name, agg in _STATISTICS.items()
            for column in SUMMARY_COLUMNS
        ),
        *(
            _metric_struct(
                "class_pct", label, percent(F.count_if(F.col("label") == label), n_rows)
            )
            for label in (0, 1)
        ),
    ]
    per_carrier = [
        F.when(n_rows > 0, _metric_struct("avg_delay", carrier, F.avg("depdelay"))),
        F.when(n_late > 0, _metric_struct("late_count", carrier, n_late)),
    ]
    metrics = F.when(F.grouping("carrier") == 1, F.array(*totals)).otherwise(
        F.array_compact(F.array(*per_carrier))
    )
    longest = rank_delays(flights, (), 5).select(
        F.array(_metric_struct("longest", F.col("place"), F.col("depdelay")))
    )
    rollup_df = df.rollup("carrier").agg(metrics.alias("figures")).select("figures")
    return rollup_df.union(longest).select(F.inline("figures"))


def _metric_struct(section: str, item: object, amount: Column) -> Column:
    item = F.lit(item).cast("string")
    amount = amount.cast("double")
    return F.struct(
        F.lit(section).alias("section"), item.alias("item"), amount.alias("amount")
    )
