"""Integration with ``pyspark.ml``: build feature vectors for any of its estimators and convert its trees to nodes.

A converted tree can be described, stored and scored like any other. Spark ML bins every indicator of every
row, so :mod:`aerolens.trees.growth` trains faster on large tables.
"""

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from aerolens.operators.features import FeatureSet
from aerolens.operators.vectors import get_slot_names
from aerolens.operators.vocabulary import Vocabulary
from aerolens.runtime.scratch import scratch_path
from aerolens.trees.growth import DEFAULT_DEPTH
from aerolens.trees.nodes import INDICATOR_THRESHOLD, NO_CHILD, Node
from aerolens.trees.training_rows import MAX_BINS

# Spark ML caches each row as one int per slot, even for sparse vectors, and scans that cache at every level.
BINNED_BYTES_PER_TASK = 64 * 2**20
_BYTES_PER_SLOT, _BYTES_PER_ROW = 4, 104


def with_features(
    df: DataFrame, features: FeatureSet, vocabulary: Vocabulary
) -> DataFrame:
    """Add ``features``, a Spark ML vector with the slots from :func:`aerolens.operators.vectors.get_slot_names`.

    Null and unseen categories are encoded as all zeros. Rows must have no missing numeric features. The vocabulary
    is joined rather than collected, so it can be any size.
    """
    indexed_df = vocabulary.index(df, unknown="keep")
    encoders = []
    for column, size in vocabulary.sizes.items():
        if size:
            # Null and unseen values have the last index, which the encoder drops.
            index_col = f"{column}_indexed"
            indexed_df = indexed_df.withMetadata(
                index_col, {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
            )
            encoders.append(
                OneHotEncoder(inputCol=index_col, outputCol=f"{column}_encoded")
            )
    input_cols = [*(encoder.getOutputCol() for encoder in encoders), *features.numbers]
    pipeline = Pipeline(
        stages=[*encoders, VectorAssembler(inputCols=input_cols, outputCol="features")]
    )
    return (
        pipeline.fit(indexed_df).transform(indexed_df).select(*df.columns, "features")
    )


def fit_tree(
    df: DataFrame, seed: int, max_depth: int = DEFAULT_DEPTH, max_bins: int = MAX_BINS
) -> DecisionTreeClassificationModel:
    """Fit a Gini tree to ``label`` on the output of :func:`with_features`, with up to ``max_bins`` bins per numeric feature.

    Larger inputs are spread over more tasks, so each holds at most about ``BINNED_BYTES_PER_TASK`` of binned rows.
    """
    train_df = _repartition_if_oversized(df.select("label", "features"))
    return DecisionTreeClassifier(maxDepth=max_depth, maxBins=max_bins, seed=seed).fit(
        train_df
    )


def convert_spark_ml_tree(
    model: DecisionTreeClassificationModel, features: FeatureSet, vocabulary: Vocabulary
) -> Node:
    """Convert a model fitted on the output of :func:`with_features` to a :class:`Node` tree with named features."""
    spark = vocabulary.entries.sparkSession
    # Saving the model is the only public way to access a Spark ML tree's nodes.
    path = scratch_path(spark, "tree")
    model.save(path)
    nodes = spark.read.parquet(f"{path}/data")
    used_slots = nodes.selectExpr("split.featureIndex AS slot")
    names_by_slot = dict(
        get_slot_names(vocabulary, features.numbers)
        .join(used_slots, "slot", "left_semi")
        .collect()
    )
    rows_by_id = {row.id: row for row in nodes.collect()}

    def convert_node(row: Row) -> Node:
        n_on_time, n_delayed, *_ = [*map(round, row.impurityStats), 0]
        node = Node(row.id, n_on_time, n_delayed, row.prediction)
        if row.leftChild == NO_CHILD:
            return node
        left = convert_node(rows_by_id[row.leftChild])
        right = convert_node(rows_by_id[row.rightChild])
        (split_value,) = row.split.leftCategoriesOrThreshold
        node.feature = names_by_slot[row.split.featureIndex]
        if row.split.numCategories < 0:
            node.threshold, node.children = split_value, (left, right)
        else:
            node.threshold, node.children = INDICATOR_THRESHOLD, (
                (right, left) if split_value else (left, right)
            )
        return node

    return convert_node(rows_by_id[0]).renumbered()


def _repartition_if_oversized(df: DataFrame) -> DataFrame:
    """Repartition if any partition would be too large after binning. On-disk size is a poor proxy for binned size."""
    partition_counts = df.groupBy(F.spark_partition_id()).count()
    n_rows, max_partition_rows = partition_counts.agg(
        F.sum("count"), F.max("count")
    ).first()
    if not n_rows:
        return df
    row_bytes = _BYTES_PER_SLOT * df.first().features.size + _BYTES_PER_ROW
    rows_per_task = max(1, BINNED_BYTES_PER_TASK // row_bytes)
    if max_partition_rows <= rows_per_task:
        return df
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, math.ceil(n_rows / rows_per_task)))
