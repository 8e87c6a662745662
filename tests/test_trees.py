"""Test decision tree training, scoring and rule extraction against brute-force reference implementations."""

import json
import math
import subprocess
import sys
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from aerolens.flights.labels import get_usable_flights
from aerolens.flights.rebalancing import rebalance_at_random
from aerolens.flights.records import FEATURES
from aerolens.operators.features import FeatureSet
from aerolens.operators.vectors import assemble_vectors
from aerolens.operators.vocabulary import Vocabulary
from aerolens.plans.saved_trees import saved_tree_json
from aerolens.runtime.sizing import create_local_dataframe
from aerolens.sources.tables import read_table
from aerolens.trees import blocks, spark_ml
from aerolens.trees.describing import extract_leaf_rules, trace_local_paths, trace_paths
from aerolens.trees.growth import grow_tree, grow_trees
from aerolens.trees.model import TreeModel
from aerolens.trees.nodes import NODE_SCHEMA, Node, load_if_small, build_node_table
from aerolens.trees.rules import apply_rules
from aerolens.trees.scoring import score, score_stored, count_labels_by_leaf
from aerolens.trees.splits import best_splits
from aerolens.trees.training_rows import packed
from tests import brute_force
from tests.support import assert_same_rows, build_distance_tree, read_table_rows

SINGLE_NUMERIC_FEATURE = FeatureSet(categories=(), numbers=("x",))


@pytest.fixture(scope="module")
def flights(spark, odd_dir):
    return get_usable_flights(read_table(spark, odd_dir, "flights_train"))


@pytest.fixture(scope="module")
def flight_rows(odd_dir):
    return brute_force.filter_usable(read_table_rows(odd_dir, "flights_train"))


def by_path(tree: Node) -> dict[str, tuple]:
    return {
        path: (
            *((node.feature, node.threshold) if node.children else (None, None)),
            node.n_on_time,
            node.n_delayed,
        )
        for path, node in tree.by_path().items()
    }


def assert_counts_are_exact(df, features: FeatureSet, tree: Node) -> None:
    leaf_counts = count_labels_by_leaf(
        df, features, build_node_table(df.sparkSession, {0: tree})
    )
    leaves = [
        (node.number, node.n_on_time, node.n_delayed)
        for node in tree.nodes()
        if not node.children
    ]
    assert_same_rows(leaf_counts.select("leaf_no", "n_negative", "n_positive"), leaves)


def test_jointly_trained_trees_match_brute_force(flights, flight_rows):
    subsets = [F.lit(True), F.col("origin") == "HUB", F.col("label") == 1, F.lit(False)]
    subset_rows = [
        flight_rows,
        [row for row in flight_rows if row["origin"] == "HUB"],
        [row for row in flight_rows if brute_force.label(row)],
        [],
    ]
    with packed(flights.repartition(5), FEATURES, subsets) as training_data:
        trees = grow_trees(training_data, max_depth=8)
    assert [by_path(tree) for tree in trees] == [
        brute_force.grow_reference_tree(rows, 8) for rows in subset_rows
    ]
    assert by_path(trees[0].cut_at(3)) == brute_force.grow_reference_tree(
        flight_rows, 3
    )


def test_training_recovers_from_cache_eviction(spark, flights, monkeypatch):
    rebalanced_df = rebalance_at_random(flights)
    java_context = spark.sparkContext._jsc
    evicted_rdd_ids = []

    def evict_cache_and_find_splits(*args):
        for rdd_id in java_context.getPersistentRDDs():
            java_context.sc().env().blockManager().master().removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)
        return best_splits(*args)

    monkeypatch.setattr(
        "aerolens.trees.growth.best_splits", evict_cache_and_find_splits
    )
    assert by_path(
        grow_tree(rebalanced_df, FEATURES, max_depth=3)
    ) == brute_force.grow_reference_tree(rebalanced_df.collect(), 3)
    assert len(evicted_rdd_ids) >= 3


def test_executor_code_unpickles_without_package_installed(tmp_path):
    pickled_task = cloudpickle.dumps(
        (blocks.pack, blocks.count, blocks.Condition("x", None, 0.5, True))
    )
    load_script = "import pickle, sys; sys.modules['aerolens'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", load_script],
        input=pickled_task,
        cwd=tmp_path,
        check=True,
    )


@pytest.mark.parametrize("huge", [False, True])
def test_numeric_binning_preserves_exact_counts(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    df = spark.range(20_000).selectExpr(
        "sin(id) AS x", "double(sin(id) > 0.3 OR id % 10 = 0) AS label"
    )
    tree = grow_tree(df, SINGLE_NUMERIC_FEATURE, max_depth=3, max_bins=64)
    assert tree.threshold == pytest.approx(0.3, abs=0.05)
    assert_counts_are_exact(df, SINGLE_NUMERIC_FEATURE, tree)
    assert grow_tree(
        df, SINGLE_NUMERIC_FEATURE, max_depth=1, max_bins=None
    ).threshold == pytest.approx(0.3, abs=0.005)


@pytest.mark.parametrize("max_bins", [None, 4])
def test_splits_separate_extreme_and_adjacent_floats(spark, max_bins):
    values = [
        -math.inf,
        -1.7e308,
        -1.6e308,
        math.nextafter(1, 0),
        1.0,
        1.6e308,
        1.7e308,
        math.inf,
    ]
    df = create_local_dataframe(
        spark,
        [(value, float(i % 2)) for i, value in enumerate(values)],
        "x double, label double",
    )
    tree = grow_tree(df, SINGLE_NUMERIC_FEATURE, max_depth=7, max_bins=max_bins)
    assert_counts_are_exact(df, SINGLE_NUMERIC_FEATURE, tree)
    if max_bins is None:
        assert sum(not node.children for node in tree.nodes()) == len(values)


def test_bin_edges_are_computed_per_subset(spark):
    df = spark.range(3000).selectExpr(
        "id", "id % 3 AS fold", "sin(id) * (1 + fold) AS x", "x > 0.31 AS label"
    )
    subsets = [F.col("fold") != fold for fold in range(3)]
    with packed(
        df.repartition(4),
        SINGLE_NUMERIC_FEATURE,
        [*subsets, F.col("id") < 5],
        max_bins=8,
    ) as training_data:
        *trees, _ = grow_trees(training_data, max_depth=2)
        assert [len(edges["x"]) for edges in training_data.bin_edges.values()] == [
            8,
            8,
            8,
        ]
    separate_trees = [
        grow_tree(df.filter(subset), SINGLE_NUMERIC_FEATURE, max_depth=2, max_bins=8)
        for subset in subsets
    ]
    assert (
        list(map(by_path, trees)) == list(map(by_path, separate_trees))
        and len({tree.threshold for tree in trees}) == 3
    )


def test_grow_tree_supports_large_max_depth(spark):
    df = (
        spark.range(15)
        .selectExpr("double(id) AS x", "double(id % 2) AS label")
        .coalesce(1)
    )
    assert grow_tree(df, SINGLE_NUMERIC_FEATURE, max_depth=40).depth == 14


def test_tree_too_large_to_compile_can_be_saved_loaded_and_applied(
    spark, flights, tmp_path
):
    tree = build_distance_tree().renumbered()
    TreeModel(FEATURES, tree, Vocabulary.fit(flights, FEATURES.categories)).save(
        str(tmp_path / "model")
    )
    loaded_model = TreeModel.load(spark, str(tmp_path / "model"), FEATURES)
    rules = extract_leaf_rules(trace_local_paths(spark, tree))
    assert (loaded_model.nodes().count(), rules.count()) == (16_383, 8192)
    explained_rows = apply_rules(loaded_model.score(flights), FEATURES, rules).collect()
    assert len(explained_rows) == flights.count()
    assert all(
        row.prediction == row.rule_prediction == (row.dist % 3 == 0)
        for row in explained_rows
    )
    assert all(brute_force.matches_rule(row, row.rule) for row in explained_rows)


def test_join_fallback_matches_compiled_result_for_overlapping_rules(
    spark, odd_dir, request
):
    holdout = read_table(spark, odd_dir, "flights_test")
    rules = extract_leaf_rules(trace_paths(read_table(spark, odd_dir, "saved_trees")))
    rules = rules.filter("model_id IN (1, 3) AND leaf_no % 3 > 0")
    compiled_result = apply_rules(holdout, FEATURES, rules).collect()
    request.getfixturevalue("as_if_huge")
    assert_same_rows(apply_rules(holdout, FEATURES, rules), compiled_result)


def test_grow_tree_rejects_invalid_hyperparameters(flights):
    with pytest.raises(ValueError, match="max_depth"):
        grow_tree(flights, FEATURES, max_depth=-1)
    with pytest.raises(ValueError, match="max_bins"):
        grow_tree(flights, FEATURES, max_bins=1)


def test_scoring_and_path_tracing_support_deep_tree(spark):
    depth = 150
    tree = Node.leaf(1, 0)
    for level in range(depth):
        tree = Node(0, level + 2, 0, 0.0, "x", level + 0.5, (tree, Node.leaf(1, 0)))
    nodes = build_node_table(spark, {0: tree.renumbered()})
    scored_df = score_stored(
        spark.range(depth + 1).selectExpr("double(id) AS x"),
        SINGLE_NUMERIC_FEATURE,
        nodes,
    )
    assert_same_rows(
        scored_df.select("x", "leaf_no"),
        [(float(x), depth + x) for x in range(depth + 1)],
    )
    assert_same_rows(trace_paths(nodes), trace_local_paths(spark, tree))


def test_trace_paths_rejects_cycle(spark):
    links = [(0, -1, -1), (1, 2, 3), (2, 1, 4), (3, -1, -1), (4, -1, -1)]
    nodes = create_local_dataframe(
        spark, [(0, *link, "x", 0.0, 0.0, 1, 1) for link in links], NODE_SCHEMA
    )
    with pytest.raises(ValueError, match="not connected"):
        trace_paths(nodes)


def test_pruned_tree_rules_match_original_predictions(spark, odd_dir):
    holdout = read_table(spark, odd_dir, "flights_test")
    for tree in load_if_small(read_table(spark, odd_dir, "saved_trees")).values():
        rules = extract_leaf_rules(trace_local_paths(spark, tree.pruned()))
        for row in apply_rules(
            score(holdout, FEATURES, tree), FEATURES, rules
        ).collect():
            assert row.rule_prediction == row.prediction
            assert (
                brute_force.matches_rule(row, row.rule)
                if brute_force.has_numbers(row)
                else row.rule is None
            )


def test_nested_json(spark, data_dir):
    nodes = {
        (node["model_id"], node["node_no"]): node
        for node in read_table_rows(data_dir, "saved_trees")
    }

    def build_children(model_id: int, node_no: int) -> list[dict]:
        node = nodes[model_id, node_no]
        if node["left_child"] < 0:
            return [{"name": f"Predict: {node['prediction']}"}]
        name = "".join(char for char in node["feature"] if char not in "()")
        threshold = Decimal(repr(node["threshold"])).quantize(
            Decimal("0.1"), ROUND_HALF_UP
        )
        branches = ("<=", node["left_child"]), (">", node["right_child"])
        return [
            {
                "name": f"{name} {op} {threshold}",
                "children": build_children(model_id, child),
            }
            for op, child in branches
        ]

    documents = {
        model_id: {"name": "Root", "children": build_children(model_id, 0)}
        for model_id, node_no in nodes
        if node_no == 0
    }
    expected = [
        (key, json.dumps(tree, separators=(",", ":"), ensure_ascii=False))
        for key, tree in documents.items()
    ]
    assert_same_rows(saved_tree_json(spark, data_dir), expected)


def test_model_save_load_round_trip(spark, flights, tmp_path):
    model = TreeModel.fit(flights, FEATURES, max_depth=3)
    path = str(tmp_path / "model")
    model.save(path)
    loaded_model = TreeModel.load(spark, path, FEATURES)
    assert by_path(loaded_model.tree) == by_path(model.tree)
    assert loaded_model.settings == {"max_depth": 3, "max_bins": 7000}
    assert_same_rows(loaded_model.vocabulary.entries, model.vocabulary.entries)
    with pytest.raises(FileExistsError):
        model.save(path)


def test_feature_vectors_predictions_and_importances_match_spark_ml(
    spark, flights, odd_dir
):
    vocabulary = Vocabulary.fit(flights, FEATURES.categories)
    ml_model = spark_ml.fit_tree(
        spark_ml.with_features(flights, FEATURES, vocabulary), seed=1
    )
    model = TreeModel(
        FEATURES,
        spark_ml.convert_spark_ml_tree(ml_model, FEATURES, vocabulary),
        vocabulary,
    )

    assert_counts_are_exact(flights, FEATURES, model.tree)
    importances = [
        row.importance for row in model.importances().orderBy("slot").collect()
    ]
    assert importances == pytest.approx(list(ml_model.featureImportances.toArray()))

    holdout = assemble_vectors(
        get_usable_flights(read_table(spark, odd_dir, "flights_test")),
        vocabulary,
        FEATURES.numbers,
    )
    ml_scored_df = ml_model.transform(
        spark_ml.with_features(holdout, FEATURES, vocabulary)
    )
    ml_scored_df = ml_scored_df.withColumnRenamed("prediction", "ml_prediction")
    for row in model.score(
        ml_scored_df.withColumn("dense", vector_to_array("features"))
    ).collect():
        assert row.prediction == row.ml_prediction
        assert len(row.dense) == row.n_slots
        assert {index: value for index, value in enumerate(row.dense) if value} == dict(
            zip(row.slots, row.entries)
        )
