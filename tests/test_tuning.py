"""Test that user settings are applied and that the tuning job and logistic baseline match brute-force references."""

from itertools import product
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from aerolens.cli import main
from aerolens.flights.records import FEATURES
from aerolens.jobs.logistic_baseline import delay_logistic_baseline_job
from aerolens.jobs.tuning import TuningGrid, delay_tuning_job, run_tuning
from aerolens.sources.tables import table_path
from aerolens.trees.model import TreeModel
from tests import brute_force
from tests.support import assert_same_rows, read_table_rows, write_tables


def test_delay_study_applies_cli_options(spark, sample_dir, tmp_path):
    def run_study(seed: int) -> TreeModel:
        lines_path = table_path(sample_dir, "flight_lines")
        output = str(tmp_path / str(seed))
        options = f"--seed {seed} --keep-rate 0.6 --max-bins 2 --depths 1 3 --n-folds 2".split()
        assert main(["delay-study", *options, lines_path, lines_path, output]) == 0
        assert_same_rows(
            spark.read.parquet(f"{output}/depth_scores")["max_depth", "fold"],
            product([1, 3], [0, 1]),
        )
        on_time = dict(
            spark.read.parquet(f"{output}/class_shares")
            .filter("delayed = 0")["stage", "n"]
            .collect()
        )
        assert on_time["after"] / on_time["before"] == pytest.approx(0.6, abs=0.06)
        return TreeModel.load(spark, f"{output}/model", FEATURES)

    model1, model2 = run_study(1), run_study(2)
    assert model1.tree.n_on_time != model2.tree.n_on_time and (
        model1.settings["seed"],
        model2.settings["seed"],
    ) == (1, 2)
    splits = {
        (node.feature, node.threshold)
        for node in model1.tree.nodes()
        if node.feature in FEATURES.numbers
    }
    assert (
        splits
        and len(dict(splits)) == len(splits)
        and all(threshold % 1 == 0 for _, threshold in splits)
    )


def test_delay_rules_applies_cli_options(spark, odd_dir, tmp_path):
    train_path = table_path(odd_dir, "flights_train")
    assert (
        main(
            [
                "delay-rules",
                train_path,
                str(tmp_path / "out"),
                "--keep-rate",
                "0",
                "--depths",
                "2",
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out" / "rules"))["rule", "prediction"],
        [("", 1.0)],
    )


def test_tuning_matches_independent_fits(spark, odd_dir, tmp_path):
    flights = brute_force.filter_usable(read_table_rows(odd_dir, "flights_train"))
    output = str(tmp_path / "out")

    def downsample(keep_pct: int) -> list[dict]:
        return [
            row
            for row in flights
            if brute_force.label(row)
            or brute_force.id_hash(row) % 10_000 < 100 * keep_pct
        ]

    counts, scores = {}, {}
    for keep_pct, depth, fold in product((29, 100), (2, 3), range(3)):
        training = [
            row for row in downsample(keep_pct) if brute_force.id_hash(row) % 3 != fold
        ]
        tree = brute_force.grow_reference_tree(training, depth)
        validation = [row for row in flights if brute_force.id_hash(row) % 3 == fold]
        pairs = [
            (brute_force.label(row), brute_force.predict(tree, row))
            for row in validation
        ]
        counts[keep_pct, 7000, depth, fold] = len(training), *map(
            pairs.count, [(1, 1), (0, 1), (1, 0), (0, 0)]
        )
        scores.setdefault((keep_pct, 7000, depth), []).append(
            brute_force.weighted_f1(pairs)
        )
    best = max(scores, key=lambda params: fmean(scores[params]))

    options = "--keep-pcts 29 100 --bin-limits 7000 --depths 2 3".split()
    assert main(["tune", table_path(odd_dir, "flights_train"), output, *options]) == 0
    expected = [
        (*key, *values, fmean(scores[key[:3]]), key[:3] == best)
        for key, values in counts.items()
    ]
    assert_same_rows(spark.read.parquet(f"{output}/scores"), expected)
    model = TreeModel.load(spark, f"{output}/model", FEATURES)
    refit = brute_force.grow_reference_tree(downsample(best[0]), best[2])
    assert tuple(model.settings.values()) == (*best, 3, None)
    assert {path: node.n_on_time for path, node in model.tree.by_path().items()} == {
        p: n[2] for p, n in refit.items()
    }


def test_seed_changes_sample_but_not_folds(spark, sample_dir, tmp_path):
    def tune(seed: int | None) -> list:
        grid = TuningGrid(
            keep_pcts=[29], bin_limits=[7000], depths=[0], n_folds=2, seed=seed
        )
        return sorted(
            run_tuning(
                spark,
                table_path(sample_dir, "flights_train"),
                f"{tmp_path}/{seed}",
                grid,
            ).collect()
        )

    unseeded, seeded = tune(None), tune(5)
    assert [row.n_train for row in unseeded] != [row.n_train for row in seeded]
    assert [row.tp + row.fn for row in unseeded] == [row.tp + row.fn for row in seeded]


def test_tuning_job_on_sample_data(spark, sample_dir):
    rows = delay_tuning_job(spark, sample_dir).collect()
    assert (
        len({row[:4] for row in rows}) == 54 and sum(row.is_best for row in rows) == 3
    )
    assert {row.avg_f1 for row in rows if row.max_bins == 32} != {
        row.avg_f1 for row in rows if row.max_bins == 7000
    }
    assert all(
        row.tp / (row.tp + row.fn) + row.tn / (row.tn + row.fp) >= 1.3
        for row in rows
        if row.keep_pct == 29
    )


def test_tuning_on_empty_input_selects_smallest_params(spark, empty_dir):
    rows = delay_tuning_job(spark, empty_dir).collect()
    assert len(rows) == 54 and {row[4:10] for row in rows} == {(0, 0, 0, 0, 0, 0.0)}
    assert {row[:3] for row in rows if row.is_best} == {(29, 32, 4)}


def test_logistic_baseline_matches_newton_solution(spark, odd_dir, tmp_path):
    train, holdout = (
        brute_force.filter_usable(read_table_rows(odd_dir, name))
        for name in ("flights_train", "flights_test")
    )
    levels = list(
        {
            (name, row[name])
            for row in train
            for name in FEATURES.categories
            if row[name] is not None
        }
    )

    def build_design_matrix(flights: list[dict]) -> np.ndarray:
        return np.array(
            [
                [*(row[c] == v for c, v in levels), *map(row.get, FEATURES.numbers), 1]
                for row in flights
            ]
        )

    inputs = build_design_matrix(train)
    labels = np.array(list(map(brute_force.label, train)))
    weights = np.zeros(inputs.shape[1])
    penalty = np.diag(0.01 * len(train) * inputs.var(axis=0, ddof=1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-inputs @ weights))
        hessian = inputs.T * (p * (1 - p)) @ inputs + penalty
        weights -= np.linalg.solve(hessian, inputs.T @ (p - labels) + penalty @ weights)

    output = str(tmp_path / "out")
    assert (
        main(
            [
                "baseline",
                table_path(odd_dir, "flights_train"),
                table_path(odd_dir, "flights_test"),
                output,
            ]
        )
        == 0
    )
    rows = spark.read.parquet(f"{output}/predictions").collect()
    expected = sorted(1 / (1 + np.exp(-build_design_matrix(holdout) @ weights)))
    assert sorted(row.p_delayed for row in rows) == pytest.approx(expected, rel=2e-3)
    assert (
        {row.n_slots for row in rows}
        == {len(levels) + 5}
        == {spark.read.parquet(f"{output}/slots").count()}
    )
    scored_df = LogisticRegressionModel.load(f"{output}/model").transform(
        spark.read.parquet(f"{output}/holdout")
    )
    f1 = brute_force.weighted_f1(
        [(row.label, row.prediction) for row in scored_df.collect()]
    )
    assert spark.read.parquet(
        f"{output}/holdout_metrics"
    ).first().weighted_f1 == pytest.approx(f1)


@pytest.mark.parametrize("only_class", [0.0, 1.0, None])
def test_logistic_baseline_with_single_class_or_empty_training_set(
    spark, odd_dir, tmp_path, only_class
):
    flights = brute_force.filter_usable(read_table_rows(odd_dir, "flights_train"))
    tables = {
        "flights_train": [
            row for row in flights if brute_force.label(row) == only_class
        ],
        "flights_test": [flights[0], flights[0] | {"dist": -np.inf}],
    }
    (row,) = delay_logistic_baseline_job(
        spark, write_tables(tmp_path, tables)
    ).collect()
    assert row.p_delayed == only_class
