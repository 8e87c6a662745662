"""Test that random samples and sketch estimates are within their error bounds of the exact results."""

import math
import shutil
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aerolens.flights.labels import get_labelled_flights
from aerolens.flights.rebalancing import rebalance_by_id
from aerolens.flights.records import FLIGHT_COLUMNS
from aerolens.operators.profiling import estimate_distinct
from aerolens.operators.sampling import (
    downsample_to_minority_class,
    hash_sample_predicate,
    random_sample_predicate,
)
from aerolens.plans import delays, photos, profiles, samples
from aerolens.plans.common_sql import NUMERIC_COLUMNS
from aerolens.sources.lines import numbered, portable_position, read_lines
from aerolens.sources.tables import read_all_flights, read_table, table_path
from tests import brute_force
from tests.support import (
    assert_same_rows,
    run_sql,
    read_table_rows,
    write_lines,
    write_tables,
)


def all_flights(data_dir: str) -> list[dict]:
    return read_table_rows(data_dir, "flights_train") + read_table_rows(
        data_dir, "flights_test"
    )


def get_sorted_valid_values(flights: list[dict], column: str) -> list[float]:
    return sorted(
        row[column]
        for row in flights
        if row[column] is not None and not math.isnan(row[column])
    )


def assert_sampled_from(sample: list[dict], flights: list[dict], rate: float) -> None:
    assert Counter(map(repr, sample)) <= Counter(map(repr, flights))
    for column in ("carrier", "origin", None):
        sample_counts = Counter(row.get(column) for row in sample)
        for value, n in Counter(row.get(column) for row in flights).items():
            assert abs(sample_counts[value] - rate * n) <= 5 * math.sqrt(rate * n) + 5


def assert_near_quantile(
    estimate: float, values: list[float], quantile: float, rank_error: float
) -> None:
    lower_rank = bisect_left(values, estimate)
    upper_rank = bisect_right(values, estimate)
    assert lower_rank < upper_rank
    assert (
        lower_rank / len(values) <= quantile + rank_error
        and upper_rank / len(values) >= quantile - rank_error
    )


def test_preview(spark, data_dir):
    flights = all_flights(data_dir)
    preview_rows = profiles.flight_preview(spark, data_dir).collect()
    assert len(preview_rows) == min(10, len(flights))
    assert Counter(repr(row.asDict()) for row in preview_rows) <= Counter(
        map(repr, flights)
    )


def test_random_sample(spark, data_dir):
    sample = samples.flight_random_sample(spark, data_dir).collect()
    assert_sampled_from(
        [row.asDict() for row in sample],
        read_table_rows(data_dir, "flights_train"),
        0.01,
    )
    assert_same_rows(samples.flight_random_sample(spark, data_dir), sample)


def test_stratified_downsample(spark, data_dir):
    flights = [
        row | {"delayed": brute_force.label(row)}
        for row in read_table_rows(data_dir, "flights_train")
    ]
    sample = samples.stratified_downsample(spark, data_dir).collect()
    on_time = [row.asDict() for row in sample if row.delayed != 1]
    assert_sampled_from(on_time, [row for row in flights if row["delayed"] == 0], 0.29)
    assert_same_rows(
        [row for row in sample if row.delayed],
        [row.values() for row in flights if row["delayed"]],
    )
    assert_same_rows(samples.stratified_downsample(spark, data_dir), sample)


def test_rebalance_by_id_is_partition_independent_and_idempotent(spark, odd_dir):
    flights = get_labelled_flights(read_table(spark, odd_dir, "flights_train"))
    assert_same_rows(
        rebalance_by_id(rebalance_by_id(flights.repartition(7))),
        rebalance_by_id(flights),
    )


def test_downsample_with_balanced_and_missing_classes(spark):
    df = spark.range(100).selectExpr("id", "id % 2 AS kind")
    assert downsample_to_minority_class(df, "id", "kind", [0, 1]).count() == 100
    assert downsample_to_minority_class(df, "id", "kind", [0, 1, 2]).count() == 0


def test_hash_sample_rejects_invalid_rate(spark):
    with pytest.raises(ValueError, match="rate"):
        hash_sample_predicate("id", 29)


def test_distinct_estimates(spark, data_dir):
    flights = all_flights(data_dir)
    estimates = profiles.approx_flight_distinct_counts(spark, data_dir).collect()
    assert len(estimates) == 12
    for column, n_non_null, estimate in estimates:
        values = [row[column] for row in flights]
        assert n_non_null == sum(value is not None for value in values)
        exact = len({value if value == value else "not a number" for value in values})
        assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_distinct_estimate_is_independent_of_duplicates_and_partitioning(spark):
    df = spark.range(300_000)
    variants = df.coalesce(1), df.repartition(5), df.union(df)
    (estimate,) = {
        variant.agg(estimate_distinct("id")).first()[0] for variant in variants
    }
    assert estimate == pytest.approx(300_000, rel=0.03)


def test_split_points(spark, data_dir):
    flights = read_table_rows(data_dir, "flights_train")
    points = profiles.approx_split_points(spark, data_dir).collect()
    for column in NUMERIC_COLUMNS:
        values, column_points = get_sorted_valid_values(flights, column), sorted(
            row for row in points if row.feature == column
        )
        assert [row.k for row in column_points] == (
            list(range(1, 32)) if values else []
        )
        assert [row.split_point for row in column_points] == sorted(
            row.split_point for row in column_points
        )
        for row in column_points:
            assert row.n == len(values)
            assert_near_quantile(row.split_point, values, row.k / 32, 0.001)


def test_delay_quantiles(spark, data_dir):
    by_origin = defaultdict(list)
    for flight in all_flights(data_dir):
        by_origin[flight["origin"]].append(flight)
    delays_by_origin = {
        origin: values
        for origin, rows in by_origin.items()
        if (values := get_sorted_valid_values(rows, "depdelay"))
    }
    estimates = delays.approx_delay_quantiles_by_origin(spark, data_dir).collect()
    assert {row.origin: row.n for row in estimates} == {
        origin: len(values) for origin, values in delays_by_origin.items()
    }
    for row in estimates:
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert_near_quantile(
                estimate, delays_by_origin[row.origin], quantile, 0.002
            )


def test_monthly_users(spark, data_dir):
    _, exact = run_sql(
        data_dir,
        """SELECT date_trunc('month', created_dt)::DATE, count(*), count(DISTINCT user_id), count(DISTINCT photo_id)
           FROM photos JOIN photo_times USING (photo_id) WHERE photo_id <> '' GROUP BY 1""",
    )
    estimates = {
        row.created_month: row
        for row in photos.approx_monthly_photo_users(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for month, n_rows, *distinct_counts in exact:
        assert estimates[month].n_rows == n_rows
        assert list(estimates[month][2:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


@pytest.mark.parametrize(
    "sample", [samples.flight_random_sample, samples.stratified_downsample]
)
def test_random_sampling_treats_duplicates_independently_and_ignores_input_splits(
    spark, tmp_path, settings, sample
):
    duplicates = pa.table(
        {
            "_id": ["same"] * 20_000,
            "depdelay": [0.0] * 20_000,
            "dist": [0.0] * 10_000 + [1.0] * 10_000,
        }
    )
    pq.write_table(
        duplicates, table_path(str(tmp_path), "flights_train"), row_group_size=500
    )
    baseline_rows = sample(spark, str(tmp_path)).collect()
    assert 0 < sum(row.dist for row in baseline_rows) < 10_000

    settings("spark.sql.files.maxPartitionBytes", 1000)
    assert (
        sample(spark, str(tmp_path)).select(F.spark_partition_id()).distinct().count()
        > 3
    )
    assert_same_rows(sample(spark, str(tmp_path)), baseline_rows)


def test_random_sampling_of_partitioned_table(spark, tmp_path):
    source_dir = tmp_path / "here"
    copy_dir = tmp_path / "some=where" / "else é"
    for day in range(365):
        partition_dir = source_dir / "flights_train.parquet" / f"day={day}"
        partition_dir.mkdir(parents=True)
        rows = pa.table(
            {
                "_id": [str(day)] * 60,
                "dofw": pa.array(range(60), pa.int32()),
                "depdelay": [0.0] * 60,
            }
        )
        pq.write_table(rows, partition_dir / "part-0.parquet")
    shutil.copytree(source_dir, copy_dir)
    for sample, rate in (
        (samples.flight_random_sample, 0.01),
        (samples.stratified_downsample, 0.29),
    ):
        sampled_df = sample(spark, str(source_dir)).drop("delayed")
        expected_count = 365 * 60 * rate
        rows = sampled_df.collect()
        assert tuple(sampled_df.columns) == FLIGHT_COLUMNS
        assert (
            abs(len(rows) - expected_count) < 5 * math.sqrt(expected_count)
            and len({row.dofw for row in rows}) > 50
        )
        assert_same_rows(sample(spark, str(copy_dir)).drop("delayed"), rows)
    assert (
        read_all_flights(
            spark, write_tables(source_dir, {"flights_test": [{}]})
        ).count()
        == 365 * 60 + 1
    )


def test_random_sampling_of_text_files_with_same_name(spark, tmp_path):
    def write_and_sample(folder: str) -> list[tuple[int, str]]:
        for day in range(30):
            write_lines(tmp_path / folder / str(day) / "flights.json", [str(day)] * 40)
        lines = read_lines(spark, f"{tmp_path / folder}/*")
        with numbered(lines) as numbered_df:
            return sorted(
                numbered_df.filter(
                    random_sample_predicate(0.2, 1, portable_position(lines))
                )["line_no", "raw_line"].collect()
            )

    sampled_rows = write_and_sample("here")
    assert len(
        {line_no for line_no, _ in sampled_rows}
    ) > 35 and sampled_rows == write_and_sample("some where/else")
