"""Level-wise decision tree training using Gini impurity.

Each level takes one pass over the cached training rows, shared by all nodes at that level and by all trees
trained together. Counts are exact and tie-breaking is deterministic, so results do not depend on partitioning or
cluster size.
"""

from pyspark.sql import DataFrame

from aerolens.operators.features import FeatureSet
from aerolens.runtime.scratch import checkpoint_dataframe
from aerolens.trees.nodes import Node
from aerolens.trees.splits import find_best_split_per_feature, best_splits
from aerolens.trees.training_rows import MAX_BINS, TrainingRows, packed

DEFAULT_DEPTH = 5


def grow_tree(
    df: DataFrame,
    features: FeatureSet,
    max_depth: int = DEFAULT_DEPTH,
    max_bins: int | None = MAX_BINS,
) -> Node:
    """Train one tree on rows with a ``label`` of 0.0 or 1.0 and no missing numeric features.

    Numeric features with more than ``max_bins`` distinct values are split only at quantile bin edges. With
    ``max_bins=None``, every threshold is evaluated.
    """
    with packed(df, features, max_bins=max_bins) as training:
        return grow_trees(training, max_depth)[0]


def grow_trees(
    training: TrainingRows, max_depth: int = DEFAULT_DEPTH, n_subsets: int | None = None
) -> list[Node]:
    """Train one tree per training subset, optionally limited to the first ``n_subsets``."""
    if max_depth < 0:
        raise ValueError(f"max_depth must not be negative, got {max_depth}")
    trees = [Node.leaf(*counts) for counts in training.class_counts[:n_subsets]]
    for depth in range(max_depth):
        impure_nodes = {
            node: training.segment(subset, steps)
            for subset, tree in enumerate(trees)
            for steps, node in tree.walk()
            if len(steps) == depth and node.gini > 0
        }
        if not impure_nodes:
            break
        for node, split in best_splits(training, impure_nodes).items():
            node.split(**split.asDict())
    return [tree.renumbered() for tree in trees]


def rank_features(df: DataFrame, features: FeatureSet) -> DataFrame:
    """Return the best single split for each non-constant feature, evaluating every threshold."""
    with packed(df, features, max_bins=None) as training:
        return checkpoint_dataframe(
            find_best_split_per_feature(
                training, Node.leaf(*training.class_counts[0]), training.segment(0)
            )
        )
