"""Evaluation metrics for binary classifiers. The positive class is 1.0.

Predictions are first aggregated into the confusion counts ``tp``, ``fp``, ``fn`` and ``tn`` per group; the other
metrics are derived from those counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolens.functions.columns import explode_rows
from aerolens.functions.numbers import ratio_or_zero

# The (label, prediction) pair for each confusion matrix cell.
_CONFUSION_CELLS = {
    "tp": (1.0, 1.0),
    "fp": (0.0, 1.0),
    "fn": (1.0, 0.0),
    "tn": (0.0, 0.0),
}


def compute_confusion_counts(
    predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts from the ``label`` and ``prediction`` columns."""
    return predictions.groupBy(*by).agg(
        *[
            F.count_if(
                (F.col("label") == label) & (F.col("prediction") == prediction)
            ).alias(name)
            for name, (label, prediction) in _CONFUSION_CELLS.items()
        ]
    )


def sum_confusion_counts(label_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts from pre-aggregated ``n_positive`` and ``n_negative`` counts per ``prediction``."""
    totals = []
    for name, (label, prediction) in _CONFUSION_CELLS.items():
        row_count = F.col("n_positive" if label else "n_negative")
        totals.append(
            F.sum(
                F.when(F.col("prediction") == prediction, row_count).otherwise(0)
            ).alias(name)
        )
    return label_counts.groupBy(*by).agg(*totals)


def confusion_counts_by_cutoff(
    label_counts: DataFrame, by: Sequence[str], score_column: str
) -> DataFrame:
    """Compute confusion counts with each distinct score as the ``cutoff``, predicting positive at or above it.

    Each group's distinct scores share one window partition, so this suits models with few of them, such as trees.
    """
    window = Window.partitionBy(*by)
    tp, fp = (
        F.sum(column).over(window.orderBy(F.desc(score_column)))
        for column in ("n_positive", "n_negative")
    )
    return _aggregate_by_score(label_counts, by, score_column).select(
        *by,
        F.col(score_column).alias("cutoff"),
        tp.alias("tp"),
        fp.alias("fp"),
        (F.sum("n_positive").over(window) - tp).alias("fn"),
        (F.sum("n_negative").over(window) - fp).alias("tn"),
    )


def total_count() -> Column:
    """Return the total row count as the sum of the confusion counts."""
    return F.expr("tp + fp + fn + tn")


def accuracy() -> Column:
    """Return the fraction of correct predictions, or null if there are no rows."""
    return F.try_divide(F.expr("tp + tn"), total_count())


def weighted_f1() -> Column:
    """Return the support-weighted average F1 of both classes, or null if there are no rows."""
    positive = _class_metric_columns(1.0)
    negative = _class_metric_columns(0.0)
    weighted_sum = (
        positive["n_actual"] * positive["class_f1"]
        + negative["n_actual"] * negative["class_f1"]
    )
    return F.try_divide(weighted_sum, total_count())


def build_confusion_matrix(
    confusion_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the confusion counts into four rows of ``label``, ``prediction`` and ``n``."""
    cells = [
        {"label": label, "prediction": prediction, "n": F.col(name)}
        for name, (label, prediction) in _CONFUSION_CELLS.items()
    ]
    return confusion_counts.select(*by, explode_rows(cells))


def compute_class_metrics(
    confusion_counts: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute counts, precision, recall and F1 per class. A metric with a zero denominator is 0."""
    return confusion_counts.select(
        *by,
        explode_rows(
            {"label": label, **_class_metric_columns(label)} for label in (0.0, 1.0)
        ),
    )


def roc_area(
    label_counts: DataFrame, by: Sequence[str], score_column: str
) -> DataFrame:
    """Compute ROC AUC: the probability that a positive row scores above a negative one, with ties counted as half.

    The rank-sum formulation avoids materializing pairs. Each group's distinct scores share one window partition,
    so this suits models with few of them, such as trees.
    """
    negatives_below = (
        F.sum("n_negative").over(Window.partitionBy(*by).orderBy(score_column))
        - F.col("n_negative") / 2
    )
    n_pairs = F.sum("n_positive").cast("double") * F.sum("n_negative")
    return (
        _aggregate_by_score(label_counts, by, score_column)
        .withColumn("wins", F.col("n_positive") * negatives_below)
        .groupBy(*by)
        .agg(*_class_totals(), F.try_divide(F.sum("wins"), n_pairs).alias("roc_area"))
    )


def _aggregate_by_score(
    label_counts: DataFrame, by: Sequence[str], score_column: str
) -> DataFrame:
    return label_counts.groupBy(*by, score_column).agg(*_class_totals())


def _class_totals() -> list[Column]:
    return [
        F.sum("n_positive").alias("n_positive"),
        F.sum("n_negative").alias("n_negative"),
    ]


def _class_metric_columns(label: float) -> dict[str, Column]:
    class_tp, class_fn, class_fp = map(
        F.col, ("tp", "fn", "fp") if label else ("tn", "fp", "fn")
    )
    n_actual = class_tp + class_fn
    n_predicted = class_tp + class_fp
    return {
        "n_actual": n_actual,
        "n_predicted": n_predicted,
        "n_correct": class_tp,
        "class_precision": ratio_or_zero(class_tp, n_predicted),
        "class_recall": ratio_or_zero(class_tp, n_actual),
        "class_f1": ratio_or_zero(2 * class_tp, n_actual + n_predicted),
    }
