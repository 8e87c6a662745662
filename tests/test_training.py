"""Test that training queries match brute-force results on small tables and are accurate on the sample holdout set."""

from collections import Counter

import pytest
from pyspark.ml.classification import DecisionTreeClassifier

from aerolens.flights.labels import get_usable_flights
from aerolens.flights.rebalancing import rebalance_at_random
from aerolens.plans import training
from aerolens.sources.tables import read_table
from tests import brute_force
from tests.support import assert_same_rows, read_table_rows


@pytest.fixture(params=["odd", "empty"])
def small_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def train_rebalanced_reference_tree(spark, data_dir: str) -> dict:
    return brute_force.grow_reference_tree(
        rebalance_at_random(
            get_usable_flights(read_table(spark, data_dir, "flights_train"))
        ).collect(),
        5,
    )


def outcomes(tree: dict, flights: list[dict]) -> list[tuple[float, float]]:
    return [
        (brute_force.label(flight), brute_force.predict(tree, flight))
        for flight in flights
    ]


def test_tree_fit(spark, small_dir):
    nodes = {
        row.node_no: row for row in training.delay_tree_fit(spark, small_dir).collect()
    }
    expected = brute_force.grow_reference_tree(
        brute_force.filter_usable(read_table_rows(small_dir, "flights_train")), 5
    )
    assert len(nodes) == len(expected)
    for path, expected_node in expected.items():
        node = nodes[0]
        for step in path:
            node = nodes[node.left_child if step == "L" else node.right_child]
        assert (
            node.feature,
            node.threshold,
            node.n_on_time,
            node.n_delayed,
        ) == expected_node
        assert node.prediction == (node.n_delayed > node.n_on_time)
        assert (
            (node.left_child is None)
            == (node.right_child is None)
            == (node.feature is None)
        )


def test_depth_selection_matches_separate_fits_per_depth_and_fold(spark, odd_dir):
    sampled_rows = brute_force.downsample_by_id(
        read_table_rows(odd_dir, "flights_train")
    )
    expected = {}
    for depth in (4, 5, 6):
        for fold in range(3):
            validation_rows = [
                row for row in sampled_rows if brute_force.id_hash(row) % 3 == fold
            ]
            tree = brute_force.grow_reference_tree(
                [row for row in sampled_rows if brute_force.id_hash(row) % 3 != fold],
                depth,
            )
            expected[depth, fold] = len(validation_rows), brute_force.weighted_f1(
                outcomes(tree, validation_rows)
            )
    mean_f1 = {
        depth: sum(expected[depth, fold][1] for fold in range(3)) / 3
        for depth in (4, 5, 6)
    }
    best_depth = max(mean_f1, key=mean_f1.get)
    rows = [
        (depth, fold, *scores, mean_f1[depth], depth == best_depth)
        for (depth, fold), scores in expected.items()
    ]
    assert_same_rows(training.tree_depth_selection(spark, odd_dir), rows)


def test_depth_selection_picks_smallest_depth_for_empty_input(spark, empty_dir):
    expected = [
        (depth, fold, 0, None, None, depth == 4)
        for depth in (4, 5, 6)
        for fold in range(3)
    ]
    assert_same_rows(training.tree_depth_selection(spark, empty_dir), expected)


def test_holdout_predictions(spark, small_dir):
    tree = train_rebalanced_reference_tree(spark, small_dir)
    expected = []
    for flight in read_table_rows(small_dir, "flights_test"):
        scores = None, None
        if brute_force.has_numbers(flight):
            scores = brute_force.predict_delay_probability(
                tree, flight
            ), brute_force.predict(tree, flight)
        expected.append((flight["_id"], brute_force.label(flight), *scores))
    assert_same_rows(training.holdout_predictions(spark, small_dir), expected)


def test_each_flight_matches_only_its_assigned_rule(spark, small_dir):
    explained_rows = training.explained_predictions(spark, small_dir).collect()
    tree = train_rebalanced_reference_tree(spark, small_dir)
    expected = []
    for flight in brute_force.filter_usable(read_table_rows(small_dir, "flights_test")):
        (rule,) = {
            row.rule
            for row in explained_rows
            if brute_force.matches_rule(flight, row.rule)
        }
        prediction = brute_force.predict(tree, flight)
        expected.append(
            (flight["_id"], brute_force.label(flight), prediction, rule, prediction)
        )
    assert_same_rows(explained_rows, expected)


def test_feature_importance(spark, small_dir):
    tree = train_rebalanced_reference_tree(spark, small_dir)
    gains = Counter()
    weighted_gini = {
        path: 2 * on_time * delayed / max(1, on_time + delayed)
        for path, (*_, on_time, delayed) in tree.items()
    }
    for path, (feature, *_) in tree.items():
        if feature:
            gains[feature] += (
                weighted_gini[path]
                - weighted_gini[path + "L"]
                - weighted_gini[path + "R"]
            )
    names = brute_force.feature_names(
        brute_force.filter_usable(read_table_rows(small_dir, "flights_train"))
    )
    expected = [(name, gains[name] / (gains.total() or 1)) for name in names]
    assert_same_rows(training.delay_feature_importance(spark, small_dir), expected)


def test_rebalancing_comparison(spark, small_dir):
    full_tree = brute_force.grow_reference_tree(
        brute_force.filter_usable(read_table_rows(small_dir, "flights_train")), 5
    )
    expected = []
    for keep_pct, tree in (
        (29, train_rebalanced_reference_tree(spark, small_dir)),
        (100, full_tree),
    ):
        pairs = outcomes(
            tree, brute_force.filter_usable(read_table_rows(small_dir, "flights_test"))
        )
        expected.append(
            (
                keep_pct,
                *map(pairs.count, [(1, 1), (0, 1), (1, 0), (0, 0)]),
                brute_force.weighted_f1(pairs),
            )
        )
    assert_same_rows(training.rebalancing_comparison(spark, small_dir), expected)


def test_spark_ml_rule_statistics_match_downsampled_flights(spark, data_dir):
    sampled_rows = brute_force.downsample_by_id(
        read_table_rows(data_dir, "flights_train")
    )
    rules = training.spark_ml_tree_rules(spark, data_dir).collect()
    assert sum(rule.n_rows for rule in rules) == len(sampled_rows)
    for rule in rules:
        labels = [
            brute_force.label(flight)
            for flight in sampled_rows
            if brute_force.matches_rule(flight, rule.rule)
        ]
        assert (rule.n_rows, rule.p_delayed * rule.n_rows) == pytest.approx(
            (len(labels), sum(labels))
        )


def test_spark_ml_rules_support_large_vocabulary(spark, odd_dir, request):
    expected = training.spark_ml_tree_rules(spark, odd_dir).collect()
    request.getfixturevalue("as_if_huge")
    assert_same_rows(training.spark_ml_tree_rules(spark, odd_dir), expected)


def test_sample_holdout_predictions_meet_recall_threshold(spark, sample_dir):
    scored_df = (
        training.holdout_predictions(spark, sample_dir)
        .select("label", "prediction")
        .dropna()
    )
    assert brute_force.mean_recall(scored_df.collect()) >= 0.65


def test_rebalancing_increases_true_positives_on_sample(spark, sample_dir):
    rebalanced, full = sorted(
        training.rebalancing_comparison(spark, sample_dir).collect()
    )
    assert rebalanced.tp > full.tp


def test_sample_cross_validation_meets_f1_threshold(spark, sample_dir):
    assert all(
        row.avg_f1 > 0.7
        for row in training.tree_depth_selection(spark, sample_dir).collect()
    )


def test_departure_time_has_highest_feature_importance_on_sample(spark, sample_dir):
    importance = dict(training.delay_feature_importance(spark, sample_dir).collect())
    assert importance.pop("crsdeptime") + importance.pop("crsdephour") > max(
        importance.values()
    )


def test_spark_ml_fits_same_tree_with_bounded_task_size(spark, odd_dir, monkeypatch):
    expected = training.spark_ml_tree_rules(spark, odd_dir).collect()
    original_fit = DecisionTreeClassifier.fit
    binned_bytes = Counter()

    def measure_and_fit(classifier, train_df):
        for partition_id, vector in train_df.selectExpr(
            "spark_partition_id()", "features"
        ).collect():
            binned_bytes[partition_id] += 4 * vector.size
        return original_fit(classifier, train_df)

    monkeypatch.setattr(DecisionTreeClassifier, "fit", measure_and_fit)
    monkeypatch.setattr("aerolens.trees.spark_ml.BINNED_BYTES_PER_TASK", 8000)
    assert_same_rows(training.spark_ml_tree_rules(spark, odd_dir), expected)
    assert max(binned_bytes.values()) <= 8000 < binned_bytes.total()
