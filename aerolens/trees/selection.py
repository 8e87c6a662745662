"""Select tree depth by cross-validation.

Training is greedy, so truncating a depth-6 tree to depth 4 gives the depth-4 tree. One tree per fold and one on
all rows, trained together to the maximum depth, therefore cover both the grid search and the refit.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from aerolens.operators.features import FeatureSet
from aerolens.operators.metrics import total_count, sum_confusion_counts, weighted_f1
from aerolens.operators.sampling import with_fold
from aerolens.runtime.session import run_concurrently
from aerolens.runtime.sizing import create_local_dataframe
from aerolens.trees.blocks import Segment
from aerolens.trees.growth import grow_trees
from aerolens.trees.model import TreeModel
from aerolens.trees.nodes import Node
from aerolens.trees.training_rows import MAX_BINS, TrainingRows, packed

# Default candidate depths and number of folds.
DEPTHS = (4, 5, 6)
N_FOLDS = 3

_SCORE_SCHEMA = (
    "max_depth int, fold int, n_valid bigint, f1 double, avg_f1 double, is_best boolean"
)


@dataclass(frozen=True)
class DepthSelection:
    """The best depth, the model of that depth fitted on all rows, and the ``scores`` per depth and fold."""

    max_depth: int
    model: TreeModel
    scores: DataFrame


def select_depth(
    df: DataFrame,
    features: FeatureSet,
    key: str,
    depths: Sequence[int] = DEPTHS,
    n_folds: int = N_FOLDS,
    max_bins: int | None = MAX_BINS,
) -> DepthSelection:
    """Select the depth with the highest mean weighted F1 across folds, breaking ties by smallest depth.

    Rows are assigned to folds by hashing ``key``. Empty folds have no F1 and are excluded from the mean.
    Numeric features with more than ``max_bins`` distinct values in a tree's training subset are split only at
    that subset's quantile bin edges. Pass None to disable binning.
    """
    depths = sorted(set(depths))
    subsets = [*(F.col("fold") != fold for fold in range(n_folds)), F.lit(True)]
    with packed(with_fold(df, key, n_folds), features, subsets, max_bins) as training:
        *fold_trees, full_tree = grow_trees(training, depths[-1])
        trials, vocabulary = run_concurrently(
            training.spark,
            lambda: _cross_validate(training, fold_trees, depths),
            lambda: training.vocabulary(subset=n_folds),
        )
    mean_f1_by_depth = {
        depth: _mean_f1([trial for trial in trials if trial.max_depth == depth])
        for depth in depths
    }
    best_depth = max(depths, key=lambda depth: mean_f1_by_depth[depth] or 0.0)
    scores = [
        (*trial, mean_f1_by_depth[trial.max_depth], trial.max_depth == best_depth)
        for trial in sorted(trials)
    ]
    model = TreeModel(
        features,
        full_tree.cut_at(best_depth),
        vocabulary,
        {"max_depth": best_depth, "max_bins": max_bins},
    )
    return DepthSelection(
        best_depth,
        model,
        create_local_dataframe(df.sparkSession, scores, _SCORE_SCHEMA),
    )


def compute_validation_confusion_counts(
    training: TrainingRows,
    trees: Sequence[Node],
    validation_segments: Sequence[Segment],
    depths: Sequence[int],
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn`` and ``tn`` per ``max_depth`` and ``tree_no`` on each tree's validation segment.

    Leaf counts for all trees and depths are computed in a single pass.
    """
    segments, leaves = [], []
    for depth in depths:
        for tree_no, (tree, validation_segment) in enumerate(
            zip(trees, validation_segments, strict=True)
        ):
            for steps, node in tree.cut_at(depth).walk():
                if not node.children:
                    leaves.append((len(segments), depth, tree_no, node.prediction))
                    segments.append((*validation_segment, *training.conditions(steps)))
    predictions = create_local_dataframe(
        training.spark,
        leaves,
        "segment int, max_depth int, tree_no int, prediction double",
    )
    leaf_counts = training.histogram(segments, ["label"]).selectExpr(
        "segment", "n_delayed AS n_positive", "n - n_delayed AS n_negative"
    )
    return sum_confusion_counts(
        predictions.join(leaf_counts, "segment", "left").fillna(0),
        ["max_depth", "tree_no"],
    )


def _cross_validate(
    training: TrainingRows, fold_trees: Sequence[Node], depths: Sequence[int]
) -> list[Row]:
    """Return ``max_depth``, the fold index, ``n_valid`` and ``f1`` for each depth and fold."""
    validation_segments = [
        training.segment(fold, inside=False) for fold in range(len(fold_trees))
    ]
    confusion_counts = compute_validation_confusion_counts(
        training, fold_trees, validation_segments, depths
    )
    return confusion_counts.select(
        "max_depth",
        "tree_no",
        total_count().alias("n_valid"),
        weighted_f1().alias("f1"),
    ).collect()


def _mean_f1(trials: Sequence[Row]) -> float | None:
    f1_scores = [trial.f1 for trial in trials if trial.f1 is not None]
    return fmean(f1_scores) if f1_scores else None
