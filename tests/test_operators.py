"""Tests for edge cases and options of the utility operators."""

import math
from itertools import accumulate

import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql import functions as F

from aerolens.functions.binning import bin_index
from aerolens.functions.numbers import format_one_decimal, percent
from aerolens.operators import metrics
from aerolens.operators.merging import union_strict
from aerolens.operators.profiling import summarize_numeric_columns
from aerolens.operators.ranking import (
    filter_top_k_candidates,
    get_top_k,
    with_preceding_aggregates,
)
from aerolens.operators.vectors import one_hot
from aerolens.operators.vocabulary import Vocabulary
from aerolens.plans import delays
from aerolens.runtime.sizing import (
    collect_if_small,
    create_local_dataframe,
    repartition_if_small,
)
from tests.support import assert_same_rows, get_physical_plan, write_tables

SPLITS = (0.0, 40.0, 100.0)
VALUES = [-1.0, -0.0, 39.9, 40.0, 100.0, 100.5, math.inf, math.nan, None]


def evaluate(spark, values, expression, schema="x double") -> list:
    return [
        row[0]
        for row in create_local_dataframe(spark, zip(values), schema)
        .select(expression)
        .collect()
    ]


def test_bin_index_handles_boundaries_and_out_of_range_values(spark):
    assert evaluate(spark, VALUES, bin_index("x", SPLITS)) == [
        None,
        0,
        0,
        1,
        1,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(spark, VALUES, bin_index("x", SPLITS, "clamp")) == [
        0,
        0,
        0,
        1,
        1,
        1,
        1,
        None,
        None,
    ]
    assert evaluate(
        spark, [math.inf, None], bin_index("x", (0.0, 40.0, math.inf), "error")
    ) == [1, None]


@pytest.mark.parametrize(
    "splits", [(), (1.0,), (1.0, 1.0), (2.0, 1.0), (0.0, math.nan)]
)
def test_bin_index_rejects_invalid_splits(splits):
    with pytest.raises(ValueError, match="split points"):
        bin_index("x", splits)


@pytest.mark.parametrize("delay", [-1.0, math.nan])
def test_strict_labeling_raises_on_invalid_delay(spark, tmp_path, delay):
    data_dir = write_tables(
        tmp_path, {"flights_train": [{"depdelay": 5.0}, {"depdelay": delay}]}
    )
    with pytest.raises(Exception, match="value outside"):
        delays.delay_labels(spark, data_dir, strict=True).collect()


def test_rounding_of_halfway_values(spark):
    assert evaluate(spark, [1, 3, 2469], percent("x", F.lit(20_000)), "x bigint") == [
        0.0,
        0.02,
        12.34,
    ]
    formatted = evaluate(
        spark, [0.25, -0.25, -0.04, 1e12, 7.0], format_one_decimal(F.col("x"))
    )
    assert formatted == ["0.3", "-0.3", "0.0", "1000000000000.0", "7.0"]


def test_union_matches_by_name_and_rejects_schema_mismatch(spark):
    df = spark.sql("SELECT 1 AS a, 2 AS b")
    assert_same_rows(
        union_strict(df, spark.sql("SELECT 2 AS b, 1 AS a")), [(1, 2), (1, 2)]
    )
    for projection in (
        "1 AS a, '2' AS b",
        "1 AS a, 2 AS c",
        "1 AS a",
        "1 AS a, 2L AS b",
    ):
        with pytest.raises(ValueError, match="columns differ"):
            union_strict(df, spark.sql(f"SELECT {projection}"))


def test_stddev_of_single_value_is_null(spark):
    df = create_local_dataframe(spark, [(2.0,), (math.nan,), (None,)], "x double")
    assert_same_rows(
        summarize_numeric_columns(df, ["x"]), [("x", 1, 2.0, None, 2.0, 2.0)]
    )


def test_carrier_reports_are_sorted_descending(spark, odd_dir):
    means = [
        row.avg_delay for row in delays.avg_delay_by_carrier(spark, odd_dir).collect()
    ]
    assert means == sorted(means, key=lambda mean: math.inf if mean is None else -mean)
    assert means[-1] is None
    counts = [
        row.count_depdelay
        for row in delays.late_count_by_carrier(spark, odd_dir).collect()
    ]
    assert counts == sorted(counts, reverse=True)


@pytest.mark.parametrize("k", [1, 5])
def test_candidate_filter_prunes_rows_and_preserves_top_k(spark, k):
    groups = {
        "spread": range(3000),
        "tied": [7] * 20 + [3] * 20,
        "few": [1, 2],
        None: [5, 6, 6],
    }
    rows = [
        (group, value, index)
        for group, values in groups.items()
        for index, value in enumerate(values)
    ]
    df = create_local_dataframe(spark, rows, "part string, x int, at int")
    order_by = [F.desc("x"), "at"]
    candidates_df = filter_top_k_candidates(df, "x", k, ["part"])
    assert_same_rows(
        get_top_k(candidates_df, order_by, k, ["part"]),
        get_top_k(df, order_by, k, ["part"]),
    )
    assert candidates_df.filter("part = 'spread'").count() <= 2 * k


def test_only_small_inputs_are_repartitioned(spark):
    expected_shuffle_by_size = {
        10: False,
        200_000: spark.sparkContext.defaultParallelism > 1,
        10**10: False,
    }
    assert {
        n: "Exchange" in get_physical_plan(repartition_if_small(spark.range(n)))
        for n in expected_shuffle_by_size
    } == expected_shuffle_by_size


def test_collect_if_small_returns_none_above_row_or_byte_limit(spark, monkeypatch):
    assert len(collect_if_small(spark.range(5), 5)) == 5
    assert collect_if_small(spark.range(0), 5) == []
    assert collect_if_small(spark.range(6), 5) is None
    monkeypatch.setattr("aerolens.runtime.sizing.MAX_COLLECTED_BYTES", 100)
    assert collect_if_small(spark.sql("SELECT repeat('x', 200) AS text"), 5) is None


@pytest.mark.usefixtures("as_if_huge")
def test_running_aggregates_span_range_partitions(spark):
    df = spark.range(500).selectExpr(
        "id div 400 AS part", "id", "id * 37 % 11 AS x", "id * 7 % 101 AS y"
    )
    result = (
        with_preceding_aggregates(df, ["part"], ["id"], ["x"], ["y"], large_groups=True)
        .orderBy("id")
        .collect()
    )
    assert len({row.range_no for row in result if row.part == 0}) > 3
    for group in (result[:400], result[400:]):
        assert [row.x_before for row in group] == [
            0,
            *accumulate(row.x for row in group[:-1]),
        ]
        assert [row.y_before for row in group] == [
            None,
            *accumulate((row.y for row in group[:-1]), max),
        ]


@pytest.mark.parametrize("huge", [False, True])
def test_reloaded_vocabulary_handles_null_and_unseen_values_in_each_mode(
    spark, tmp_path, request, huge
):
    if huge:
        request.getfixturevalue("as_if_huge")
    Vocabulary.fit(
        create_local_dataframe(spark, zip(["b", "b", "a", "", None]), "c string"), ["c"]
    ).save(str(tmp_path / "saved"))
    vocabulary = Vocabulary.load(spark, str(tmp_path / "saved"), ["c"])
    df = create_local_dataframe(spark, zip(["a", "b", "", "new", None]), "c string")
    known_rows = [("b", 0), ("", 1), ("a", 2)]

    assert vocabulary.inline != huge
    assert_same_rows(vocabulary.index(df), [*known_rows, ("new", None), (None, None)])
    assert_same_rows(vocabulary.index(df, "keep"), [*known_rows, ("new", 3), (None, 3)])
    assert_same_rows(vocabulary.index(df, "skip"), known_rows)
    assert_same_rows(vocabulary.index(df.filter("c != 'new'"), "error"), known_rows)
    for invalid_condition in ("c = 'new'", "c IS NULL"):
        with pytest.raises(Exception, match="null or unseen c"):
            vocabulary.index(df.filter(invalid_condition), "error").collect()


def test_one_hot_encodes_single_category(spark):
    assert evaluate(spark, [0, None], one_hot("x", 1), "x int") == [[1.0], None]
    assert evaluate(spark, [0, None], one_hot("x", 1, drop_last=True), "x int") == [
        [],
        None,
    ]


def test_metrics_match_spark_ml(spark):
    scored_df = spark.range(500).selectExpr(
        "double(id % 7 < 2) AS label", "(id % 5 + int(id % 7 < 3)) / 6 AS p"
    )
    scored_df = scored_df.selectExpr("*", "double(p > 0.5) AS prediction", "1 AS model")
    f1, accuracy = (
        metrics.compute_confusion_counts(scored_df)
        .select(metrics.weighted_f1(), metrics.accuracy())
        .first()
    )
    label_counts_df = scored_df.selectExpr(
        "model", "p", "bigint(label) AS n_positive", "bigint(1 - label) AS n_negative"
    )

    assert f1 == pytest.approx(MulticlassClassificationEvaluator().evaluate(scored_df))
    assert accuracy == pytest.approx(
        MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored_df)
    )
    expected_auc = BinaryClassificationEvaluator(rawPredictionCol="p").evaluate(
        scored_df
    )
    assert metrics.roc_area(
        label_counts_df, ["model"], "p"
    ).first().roc_area == pytest.approx(expected_auc)
