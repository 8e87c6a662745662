"""A trained model: a decision tree and the category vocabulary of its training data."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from aerolens.operators.features import FeatureSet
from aerolens.operators.vectors import get_slot_names
from aerolens.operators.vocabulary import Vocabulary
from aerolens.runtime.folders import exists, publish
from aerolens.runtime.session import run_concurrently
from aerolens.runtime.sizing import create_local_dataframe
from aerolens.trees.describing import compute_feature_importance
from aerolens.trees.growth import DEFAULT_DEPTH, grow_trees
from aerolens.trees.nodes import NODE_SCHEMA, Node, load_if_small, build_node_table
from aerolens.trees.scoring import score, score_stored
from aerolens.trees.training_rows import MAX_BINS, packed


@dataclass(frozen=True)
class TreeModel:
    """A ``tree`` with its input ``features``, the ``vocabulary`` that names their slots, and its training ``settings``.

    The tree is held in memory, except that a loaded tree too large to compile into a query remains a node table.
    """

    features: FeatureSet
    tree: Node | DataFrame
    vocabulary: Vocabulary
    settings: Mapping[str, object] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: FeatureSet,
        max_depth: int = DEFAULT_DEPTH,
        max_bins: int | None = MAX_BINS,
    ) -> Self:
        """Train on rows with a ``label`` and no missing numeric features.

        Numeric features with more than ``max_bins`` distinct values are split only at quantile bin edges.
        Pass None to disable binning.
        """
        with packed(df, features, max_bins=max_bins) as training:
            (tree,), vocabulary = run_concurrently(
                training.spark,
                lambda: grow_trees(training, max_depth),
                lambda: training.vocabulary(subset=0),
            )
        return cls(
            features, tree, vocabulary, {"max_depth": max_depth, "max_bins": max_bins}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, features: FeatureSet) -> Self:
        """Load a model written by :meth:`save`."""
        if not exists(spark, f"{path}/nodes"):
            raise ValueError(f"not a saved model: {path}")
        nodes = spark.read.schema(NODE_SCHEMA).parquet(f"{path}/nodes")
        trees, vocabulary, settings_json = run_concurrently(
            spark,
            lambda: load_if_small(nodes),
            lambda: Vocabulary.load(spark, f"{path}/vocabulary", features.categories),
            lambda: (
                spark.read.text(f"{path}/settings").first()[0]
                if exists(spark, f"{path}/settings")
                else "{}"
            ),
        )
        return cls(
            features,
            nodes if trees is None else trees[0],
            vocabulary,
            json.loads(settings_json),
        )

    def save(self, path: str) -> None:
        """Write ``nodes`` and ``vocabulary`` as Parquet, and ``settings`` as JSON, to a new directory."""
        nodes = self.nodes().coalesce(1) if isinstance(self.tree, Node) else self.tree
        spark = nodes.sparkSession
        settings_df = create_local_dataframe(
            spark, [[json.dumps(self.settings)]], "json string"
        )
        with publish(spark, path) as output_dir:
            run_concurrently(
                spark,
                lambda: nodes.write.parquet(f"{output_dir}/nodes"),
                lambda: self.vocabulary.save(f"{output_dir}/vocabulary"),
                lambda: settings_df.write.text(f"{output_dir}/settings"),
            )

    def nodes(self) -> DataFrame:
        """Return the tree as a node table with ``model_id`` 0."""
        if isinstance(self.tree, Node):
            return build_node_table(
                self.vocabulary.entries.sparkSession, {0: self.tree}
            )
        return self.tree

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``leaf_no``, ``prediction`` and ``p_delayed``, which are null for rows missing a numeric feature."""
        return (score if isinstance(self.tree, Node) else score_stored)(
            df, self.features, self.tree
        )

    def importances(self) -> DataFrame:
        """Return the ``slot``, name and ``importance`` of every feature. Unused features have importance 0."""
        importance_df = compute_feature_importance(self.nodes()).select(
            "feature", "importance"
        )
        slots = get_slot_names(self.vocabulary, self.features.numbers)
        return (
            slots.join(importance_df, "feature", "left")
            .select("slot", "feature", "importance")
            .fillna(0.0, "importance")
        )
