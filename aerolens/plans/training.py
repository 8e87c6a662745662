"""Training and holdout evaluation of flight delay decision trees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.flights.labels import delay_label, get_usable_flights
from aerolens.flights.rebalancing import (
    KEEP_RATE,
    SEED,
    in_random_sample,
    rebalance_at_random,
    rebalance_by_id,
)
from aerolens.flights.records import FEATURES
from aerolens.operators.metrics import sum_confusion_counts, weighted_f1
from aerolens.operators.sampling import row_position_columns
from aerolens.operators.vocabulary import Vocabulary
from aerolens.runtime.scratch import scratch_path
from aerolens.runtime.session import run_concurrently
from aerolens.runtime.sizing import create_local_dataframe
from aerolens.sources.tables import read_table
from aerolens.trees import spark_ml
from aerolens.trees.describing import extract_leaf_rules, trace_local_paths
from aerolens.trees.growth import grow_tree, grow_trees, rank_features
from aerolens.trees.model import TreeModel
from aerolens.trees.nodes import Node, is_leaf, build_node_table
from aerolens.trees.rules import apply_rules
from aerolens.trees.scoring import score, count_labels_by_leaf
from aerolens.trees.selection import select_depth
from aerolens.trees.training_rows import packed


def best_split_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the split on each feature that best separates delayed from on-time training flights.

    A lower post-split Gini ``impurity`` means the feature is more predictive on its own.
    """
    return rank_features(
        _read_usable_flights(spark, data_dir, "flights_train"), FEATURES
    )


def delay_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a depth-5 tree on all usable training flights and return its nodes. Split columns are null for leaves."""
    nodes = build_node_table(
        spark,
        {
            0: grow_tree(
                _read_usable_flights(spark, data_dir, "flights_train"), FEATURES
            )
        },
    )
    split_schema = {
        "left_child": "int",
        "right_child": "int",
        "feature": "string",
        "threshold": "double",
    }
    return nodes.select(
        F.col("node_no").cast("int"),
        *[
            F.when(~is_leaf(), F.col(column).cast(dtype)).alias(column)
            for column, dtype in split_schema.items()
        ],
        "n_on_time",
        "n_delayed",
        "prediction",
    )


def exact_greedy_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a depth-5 tree by exhaustive threshold search, making the result deterministic across clusters.

    Nodes are identified by their L/R path from the root.
    """
    tree = grow_tree(
        _read_usable_flights(spark, data_dir, "flights_train"), FEATURES, max_bins=None
    )
    rows = []
    for path, node in tree.by_path().items():
        split = (node.feature, node.threshold) if node.children else (None, None)
        rows.append((path, *split, node.n_on_time, node.n_delayed, node.prediction))
    schema = "node_path string, feature string, threshold double, n_on_time bigint, n_delayed bigint, prediction double"
    return create_local_dataframe(spark, rows, schema)


def tree_depth_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate depths 4, 5 and 6 on rebalanced flights; report F1 for each of three folds and flag the best."""
    return select_depth(
        rebalance_by_id(_read_usable_flights(spark, data_dir, "flights_train")),
        FEATURES,
        "_id",
    ).scores


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a model, then score every holdout flight.

    The model is a depth-5 tree fit on the rebalanced flights. Flights missing a numeric feature get null scores.
    """
    path = scratch_path(spark, "model")
    TreeModel.fit(
        rebalance_at_random(_read_usable_flights(spark, data_dir, "flights_train")),
        FEATURES,
    ).save(path)
    scored = TreeModel.load(spark, path, FEATURES).score(
        read_table(spark, data_dir, "flights_test")
    )
    return scored.select("_id", delay_label().alias("label"), "p_delayed", "prediction")


def explained_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tree's prediction and the matching decision rule for each usable holdout flight.

    The rules are applied independently of the tree, so the two predictions can be cross-checked.
    """
    tree = grow_tree(
        rebalance_at_random(_read_usable_flights(spark, data_dir, "flights_train")),
        FEATURES,
    )
    scored = score(
        _read_usable_flights(spark, data_dir, "flights_test"), FEATURES, tree
    )
    explained = apply_rules(
        scored, FEATURES, extract_leaf_rules(trace_local_paths(spark, tree.pruned()))
    )
    return explained.selectExpr(
        "_id", "label", "prediction AS model_prediction", "rule", "rule_prediction"
    )


def delay_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a tree and return the importance of every feature in the usable training flights.

    Importances sum to 1. Features not used in any split have an importance of 0.
    """
    flights = _read_usable_flights(spark, data_dir, "flights_train")
    tree, vocabulary = run_concurrently(
        spark,
        lambda: grow_tree(rebalance_at_random(flights), FEATURES),
        lambda: Vocabulary.fit(flights, FEATURES.categories),
    )
    return (
        TreeModel(FEATURES, tree, vocabulary)
        .importances()
        .select("feature", "importance")
    )


def rebalancing_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout confusion counts for trees trained with 29% and 100% of the on-time flights.

    Rebalancing improves recall on delays at the cost of more false positives; this measures the trade-off.
    """
    flights = _read_usable_flights(spark, data_dir, "flights_train")
    sample_predicates = {
        round(100 * KEEP_RATE): in_random_sample(row_position_columns(flights)),
        100: F.lit(True),
    }
    with packed(flights, FEATURES, list(sample_predicates.values())) as training_data:
        nodes = build_node_table(
            spark, dict(zip(sample_predicates, grow_trees(training_data)))
        )
    leaf_counts = count_labels_by_leaf(
        _read_usable_flights(spark, data_dir, "flights_test"), FEATURES, nodes
    )
    confusion = sum_confusion_counts(
        leaf_counts.withColumn("keep_pct", F.col("model_id").cast("int")), ["keep_pct"]
    )
    return confusion.withColumn("weighted_f1", weighted_f1())


def spark_ml_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a depth-5 Spark ML tree on the rebalanced flights and return its rules with feature names."""
    rebalanced = rebalance_by_id(_read_usable_flights(spark, data_dir, "flights_train"))
    vocabulary = Vocabulary.fit(rebalanced, FEATURES.categories)
    if rebalanced.isEmpty():
        tree = Node.leaf(0, 0)
    else:
        model = spark_ml.fit_tree(
            spark_ml.with_features(rebalanced, FEATURES, vocabulary), SEED
        )
        tree = spark_ml.convert_spark_ml_tree(model, FEATURES, vocabulary)
    return extract_leaf_rules(trace_local_paths(spark, tree)).select(
        "rule", "prediction", "n_rows", "p_delayed"
    )


def _read_usable_flights(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return get_usable_flights(read_table(spark, data_dir, table))
