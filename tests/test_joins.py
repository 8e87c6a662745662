"""Tests that salted joins match plain joins and distribute hot keys across partitions."""

import pytest
from pyspark.sql import functions as F

from aerolens.operators.joins import (
    HotKey,
    skew_join,
    find_hot_keys,
    join_preaggregated,
    lookup_join,
    salted_join,
)
from tests.support import assert_same_rows, get_physical_plan


def create_skewed_df(spark, n_rows: int, value_col: str, hot_every: int):
    """Create a DataFrame where every ``hot_every``-th row is a duplicate with key 0 and a few keys are null."""
    hot_condition = f"id % {hot_every} = 0"
    key_expr = f"CASE WHEN {hot_condition} THEN 0 WHEN id % 50 != 1 THEN id END AS key"
    return spark.range(n_rows, numPartitions=32).selectExpr(
        key_expr, f"IF({hot_condition}, 0, id) AS {value_col}"
    )


def get_partition_sizes(df) -> list[int]:
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def get_max_partition_fraction(df) -> float:
    sizes = get_partition_sizes(df)
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("as_if_huge")
def test_skew_join_matches_plain_join_when_both_sides_are_skewed(spark):
    left_df = create_skewed_df(spark, 600, "a", 3)
    right_df = create_skewed_df(spark, 200, "b", 4)
    hot_key, *_ = find_hot_keys(["key"], left_df, right_df)
    assert hot_key.left_slices > hot_key.right_slices > 1
    assert_same_rows(
        skew_join(left_df, right_df, ["key"]), left_df.join(right_df, "key")
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, how):
    left_df = create_skewed_df(spark, 600, "a", 3)
    right_df = create_skewed_df(spark, 200, "b", 4)
    assert find_hot_keys(["key"], left_df)
    assert_same_rows(
        lookup_join(left_df, right_df, ["key"], how), left_df.join(right_df, "key", how)
    )


@pytest.mark.parametrize("slices", [(1, 1), (5, 1), (1, 5), (3, 4)])
def test_salted_join_matches_plain_join_for_any_salt_counts(spark, slices):
    left_df = create_skewed_df(spark, 60, "a", 3)
    right_df = create_skewed_df(spark, 40, "b", 2)
    hot_keys = [
        HotKey(row[0], *slices)
        for row in left_df.select(F.xxhash64("key")).distinct().collect()
    ]
    assert_same_rows(
        salted_join(left_df, right_df, ["key"], hot_keys), left_df.join(right_df, "key")
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("hot_side", ["left", "right", "both"])
def test_skew_join_distributes_duplicate_rows_across_partitions(spark, hot_side):
    hot_intervals = {"left": (3, 10**9), "right": (10**9, 3), "both": (100, 100)}[
        hot_side
    ]
    left_df = create_skewed_df(spark, 30_000, "a", hot_intervals[0])
    right_df = create_skewed_df(spark, 30_000, "b", hot_intervals[1])
    assert get_max_partition_fraction(left_df.join(right_df, "key")) > 0.4
    assert get_max_partition_fraction(skew_join(left_df, right_df, ["key"])) < 0.25


@pytest.mark.usefixtures("as_if_huge")
def test_outer_join_distributes_hot_null_keys_across_partitions(spark):
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, NULL, id) AS key", "id")
    lookup_df = spark.range(30_000).selectExpr("id AS key", "id AS b")
    assert (
        get_max_partition_fraction(lookup_join(df, lookup_df, ["key"], "left")) < 0.25
    )


@pytest.mark.parametrize("hot_every", [3, 10**9])
def test_preaggregated_join_shuffles_each_side_once(spark, settings, hot_every):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    left_df = spark.range(30_000).selectExpr(
        f"IF(id % {hot_every} = 0, 0, id div 2) AS key", "id div 4 AS a"
    )
    right_df = spark.range(30_000).selectExpr(
        f"IF(id % {hot_every} = 0, 0, nullif(id, 7)) AS key", "id AS b"
    )

    def aggregate_left(df):
        return df.groupBy("key", "a").count()

    def aggregate_right(df):
        return df.groupBy("key").sum("b")

    joined_df = join_preaggregated(
        left_df, right_df, ["key"], aggregate_left, aggregate_right
    )
    assert get_physical_plan(joined_df).count("Exchange hashpartitioning") == (
        3 if hot_every == 3 else 2
    )
    assert get_max_partition_fraction(joined_df) < 0.25
    assert_same_rows(
        joined_df, aggregate_left(left_df).join(aggregate_right(right_df), "key")
    )


@pytest.mark.usefixtures("as_if_huge")
def test_uniform_keys_are_not_salted(spark):
    df = spark.range(50_000).selectExpr("id AS key")
    assert find_hot_keys(["key"], df, df) == []
    assert find_hot_keys(["key"], df.limit(0), df.limit(0)) == []


def test_lookup_is_broadcast_only_below_size_threshold(spark, settings, monkeypatch):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    df = create_skewed_df(spark, 300, "a", 3)
    lookup_df = spark.range(100).selectExpr("id AS key", "id AS b")
    assert "SortMergeJoin" not in get_physical_plan(lookup_join(df, lookup_df, ["key"]))
    monkeypatch.setattr("aerolens.operators.joins.MAX_BROADCAST_BYTES", 100)
    shuffled_df = lookup_join(df, lookup_df, ["key"])
    assert "SortMergeJoin" in get_physical_plan(shuffled_df)
    assert_same_rows(shuffled_df, df.join(lookup_df, "key"))


@pytest.mark.parametrize("even_side", ["Left", "Right"])
def test_skew_join_broadcasts_uniform_side_even_when_larger(spark, even_side):
    skewed_df = create_skewed_df(spark, 300, "a", 3)
    uniform_df = spark.range(1000).selectExpr("id AS key", "id AS b")
    left_df, right_df = (
        (uniform_df, skewed_df) if even_side == "Left" else (skewed_df, uniform_df)
    )
    joined_df = skew_join(left_df, right_df, ["key"])
    assert f"Build{even_side}" in get_physical_plan(
        joined_df
    ) and "Exchange hashpartitioning" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))


def test_high_fanout_join_of_small_inputs_has_balanced_partitions(spark):
    left_df, right_df = (
        spark.range(15_000).selectExpr(
            "IF(id < 5000, 0, id) AS key", f"id AS {value_col}"
        )
        for value_col in "ab"
    )
    sizes = get_partition_sizes(skew_join(left_df, right_df, ["key"]))
    assert sum(sizes) == 25_010_000 and max(sizes) < 0.25 * sum(sizes)


def test_rare_high_fanout_key_is_detected_and_salted(spark):
    key_expr = "IF(id < 8000, 0, id) AS key"
    left_df, right_df = (
        spark.range(20_000_000).selectExpr(key_expr, f"id AS {value_col}")
        for value_col in "ab"
    )
    (hot_key,) = find_hot_keys(["key"], left_df, right_df)
    sizes = get_partition_sizes(
        salted_join(
            left_df.filter("key = 0"), right_df.filter("key = 0"), ["key"], [hot_key]
        )
    )
    assert sum(sizes) == 64_000_000 and max(sizes) < 0.25 * sum(sizes)


def test_rejects_unsupported_join_types_and_mismatched_key_types(spark):
    df = spark.range(1)
    with pytest.raises(ValueError, match="join type"):
        salted_join(df, df, ["id"], [], "full")
    with pytest.raises(ValueError, match="only an inner join"):
        salted_join(df, df, ["id"], [HotKey(0, 2, 2)], "left_anti")
    with pytest.raises(ValueError, match="same types"):
        skew_join(df, df.selectExpr("int(id) AS id"), ["id"])
