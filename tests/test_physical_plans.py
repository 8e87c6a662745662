"""Tests that physical plans avoid unnecessary reads and shuffles."""

import re

import pytest

from aerolens.flights.reports import build_exploration_report
from aerolens.jobs.photo_join import run_photo_join
from aerolens.plans import (
    delays,
    encodings,
    photos,
    profiles,
    samples,
    saved_trees,
    scans,
)
from aerolens.sources.exports import DelimitedFormat
from aerolens.sources.tables import read_table
from tests.support import get_physical_plan, write_lines

# The JVM interprets larger methods instead of JIT-compiling them, which is about 30x slower.
MAX_JIT_METHOD_BYTES = 8000

EXPECTED_SHUFFLE_COUNTS = {
    delays.delay_labels: 0,
    delays.longest_departure_delays: 0,
    encodings.holdout_feature_vectors: 0,
    samples.balanced_downsample: 0,
    samples.stratified_downsample: 0,
    saved_trees.saved_tree_scoring: 0,
    scans.photo_csv_scan: 0,
    delays.delay_rate_by_factor: 1,
    photos.photo_join_key_report: 1,
    profiles.flight_numeric_summary: 1,
}


@pytest.mark.parametrize("query", EXPECTED_SHUFFLE_COUNTS)
def test_plan_has_expected_shuffle_count_and_no_python_udfs(spark, sample_dir, query):
    plan = get_physical_plan(query(spark, sample_dir))
    assert len(re.findall(r"\bExchange ", plan)) == EXPECTED_SHUFFLE_COUNTS[query]
    assert "Python" not in plan and "Arrow" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(delays.late_count_by_carrier(spark, sample_dir))
    assert "GreaterThan(depdelay,40.0)" in plan
    assert "ReadSchema: struct<carrier:string,depdelay:double>" in plan


def test_reports_avoid_redundant_scans(spark, sample_dir):
    assert (
        get_physical_plan(samples.class_balance(spark, sample_dir)).count("FileScan")
        == 1
    )
    assert (
        get_physical_plan(
            build_exploration_report(read_table(spark, sample_dir, "flights_train"))
        ).count("FileScan")
        == 2
    )


def test_text_file_join_skips_caching_and_line_numbering(spark, tmp_path, monkeypatch):
    plans, original_write = [], DelimitedFormat.write
    monkeypatch.setattr(
        DelimitedFormat,
        "write",
        lambda *args: plans.append(get_physical_plan(args[1])) or original_write(*args),
    )
    write_lines(tmp_path / "photos", ["1,p,f,5"])
    write_lines(tmp_path / "times", ["p,now"])
    assert (
        run_photo_join(
            spark, *(str(tmp_path / name) for name in ("photos", "times", "out"))
        ).count()
        == 1
    )
    (plan,) = plans
    assert plan.count("Join") == 1 and not re.search(
        "InMemoryTableScan|Window|raw_line", plan
    )


@pytest.mark.parametrize(
    "query", [delays.longest_delays_per_origin, photos.top_liked_photos_per_month]
)
def test_top_k_applies_partial_limit_before_shuffle(spark, sample_dir, query):
    assert re.search(
        r"WindowGroupLimit .* 5, Partial", get_physical_plan(query(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        saved_trees.saved_tree_confusion,
        encodings.holdout_feature_vectors,
        scans.flight_json_scan,
        scans.photo_csv_scan,
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, sample_dir, settings, capsys, query
):
    settings("spark.sql.adaptive.enabled", False)
    query(spark, sample_dir).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < MAX_JIT_METHOD_BYTES
    )
