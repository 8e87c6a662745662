"""Inspection, scoring and evaluation queries for the saved flight delay decision trees.

Model comparisons count holdout labels per leaf for all trees in one pass, then derive metrics from those counts.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolens.flights.labels import get_usable_flights
from aerolens.flights.records import FEATURES
from aerolens.functions.binning import bin_index
from aerolens.operators import metrics
from aerolens.sources.tables import read_table
from aerolens.trees.describing import (
    render_json,
    render_text,
    extract_leaf_rules,
    compute_feature_importance,
    trace_paths,
)
from aerolens.trees.nodes import get_latest_model
from aerolens.trees.scoring import score_stored, count_labels_by_leaf

_MODEL = ["model_id"]
_SCORE_BANDS = [i / 10 for i in range(11)]


def saved_tree_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each saved tree as lines of indented If/Else text."""
    return render_text(
        trace_paths(read_table(spark, data_dir, "saved_trees")), exact=False
    )


def saved_tree_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each saved tree as nested JSON for display."""
    return render_json(
        trace_paths(read_table(spark, data_dir, "saved_trees")), exact=False
    )


def saved_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one decision rule per leaf from each saved tree.

    Each rule combines the root-to-leaf conditions with ``AND`` and includes the count of matching training flights.
    """
    return extract_leaf_rules(
        trace_paths(read_table(spark, data_dir, "saved_trees")), exact=False
    ).drop("steps")


def saved_tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the importance of the features each saved tree splits on.

    A feature's importance is its fraction of the tree's total Gini impurity decrease.
    """
    return compute_feature_importance(read_table(spark, data_dir, "saved_trees"))


def saved_tree_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every holdout flight with the latest saved tree.

    ``p_delayed`` is the leaf's training delay rate. Flights missing a numeric feature get null outputs.
    """
    scored = _score_with_latest_model(
        read_table(spark, data_dir, "flights_test"), data_dir
    )
    return scored.select("_id", "leaf_no", "prediction", "p_delayed")


def saved_tree_errors_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the latest saved tree's false negatives and false positives by carrier and origin airport."""
    scored = _score_with_latest_model(
        get_usable_flights(read_table(spark, data_dir, "flights_test")), data_dir
    )
    return metrics.compute_confusion_counts(scored, ["carrier", "origin"]).select(
        "carrier",
        "origin",
        metrics.total_count().alias("n_flights"),
        F.col("fn").alias("n_missed"),
        F.col("fp").alias("n_false_alarms"),
        metrics.accuracy().alias("accuracy"),
    )


def saved_tree_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the holdout confusion matrix for each saved tree.

    There are always four rows per tree. As in the other model comparisons, only usable flights are counted.
    """
    return metrics.build_confusion_matrix(
        _holdout_confusion_counts(spark, data_dir), _MODEL
    )


def saved_tree_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class holdout precision, recall and F1 for each saved tree."""
    return metrics.compute_class_metrics(
        _holdout_confusion_counts(spark, data_dir), _MODEL
    )


def saved_tree_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout accuracy and weighted F1 per saved tree and flag the best by F1; ties go to the oldest."""
    scores = _holdout_confusion_counts(spark, data_dir).select(
        "model_id",
        metrics.total_count().alias("n_flights"),
        metrics.accuracy().alias("accuracy"),
        metrics.weighted_f1().alias("weighted_f1"),
    )
    # An unpartitioned window is safe here because there is only one row per tree.
    return scores.withColumn(
        "is_best",
        F.row_number().over(Window.orderBy(F.desc("weighted_f1"), "model_id")) == 1,
    )


def saved_tree_roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout ROC AUC for each saved tree.

    The AUC is 0.5 for a random ranking, 1 for a perfect ranking, and null if either class is missing.
    """
    return metrics.roc_area(_holdout_leaf_counts(spark, data_dir), _MODEL, "p_delayed")


def saved_tree_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout coverage, delay rate and lift for every rule in the saved trees.

    Lift is the rule's delay rate divided by the overall holdout delay rate. Rules that match no flights are
    included.
    """
    delay_rate = F.try_divide("n_positive", "n_flights")
    model_window = Window.partitionBy(_MODEL)
    overall_rate = F.try_divide(
        F.sum("n_positive").over(model_window), F.sum("n_flights").over(model_window)
    )
    return (
        _holdout_leaf_counts(spark, data_dir)
        .selectExpr(
            "model_id", "leaf_no", "n_positive + n_negative AS n_flights", "n_positive"
        )
        .withColumns(
            {"holdout_rate": delay_rate, "lift": F.try_divide(delay_rate, overall_rate)}
        )
    )


def saved_tree_alert_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each saved tree on the holdout set at every alert threshold (score >= cutoff).

    There is one row per distinct score the tree can output. These are the points of its ROC and precision-recall
    curves, used to trade off false negatives against false positives.
    """
    return metrics.confusion_counts_by_cutoff(
        _holdout_leaf_counts(spark, data_dir), _MODEL, "p_delayed"
    ).withColumns(
        {
            "alert_precision": F.expr("try_divide(tp, tp + fp)"),
            "alert_recall": F.expr("try_divide(tp, tp + fn)"),
            "weighted_f1": metrics.weighted_f1(),
        }
    )


def saved_tree_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and observed holdout delay rates for each saved tree across ten equal-width score bins.

    Trees trained on rebalanced data overestimate the delay probability; this quantifies the bias.
    """
    return (
        _holdout_leaf_counts(spark, data_dir)
        .withColumn("n", F.col("n_positive") + F.col("n_negative"))
        .filter("n > 0")
        .groupBy("model_id", bin_index("p_delayed", _SCORE_BANDS).alias("score_band"))
        .agg(
            F.sum("n").alias("n_flights"),
            F.expr("sum(n * p_delayed) / sum(n) AS expected_rate"),
            F.expr("sum(n_positive) / sum(n) AS observed_rate"),
        )
    )


def _score_with_latest_model(flights: DataFrame, data_dir: str) -> DataFrame:
    return score_stored(
        flights,
        FEATURES,
        get_latest_model(read_table(flights.sparkSession, data_dir, "saved_trees")),
    )


def _holdout_leaf_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    holdout = get_usable_flights(read_table(spark, data_dir, "flights_test"))
    return count_labels_by_leaf(
        holdout, FEATURES, read_table(spark, data_dir, "saved_trees")
    )


def _holdout_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.sum_confusion_counts(_holdout_leaf_counts(spark, data_dir), _MODEL)
