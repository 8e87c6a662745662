"""End-to-end tests that run the batch jobs through the CLI on text files."""

import json
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from aerolens.cli import main
from aerolens.flights.records import FEATURES, FLIGHT_COLUMNS, FLIGHT_SCHEMA
from aerolens.jobs import jobs_sql
from aerolens.jobs.delay_rules import delay_rules_job
from aerolens.jobs.delay_study import flight_delay_job
from aerolens.jobs.photo_join import run_incremental_photo_join
from aerolens.operators.vocabulary import Vocabulary
from aerolens.plans import delays_sql
from aerolens.runtime.scratch import get_checkpoint_dir
from aerolens.sources.exports import CSV, DelimitedFormat
from aerolens.sources.tables import table_path
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_table_rows,
    write_lines,
    write_tables,
)


@pytest.fixture(scope="module")
def json_files(odd_dir, tmp_path_factory) -> Path:
    """Write the edge-case flight lines to ``train`` and ``test`` directories and return their parent."""
    base_dir = tmp_path_factory.mktemp("json")
    lines_by_file = defaultdict(list)
    for line in sorted(
        read_table_rows(odd_dir, "flight_lines"), key=lambda line: line["line_no"]
    ):
        lines_by_file[base_dir / line["data_set"] / line["file_name"]].append(
            line["raw_line"]
        )
    for file, lines in lines_by_file.items():
        write_lines(file, lines)
    return base_dir


def run_cli(*args) -> int:
    return main(list(map(str, args)))


def read_output_lines(output_dir: Path) -> list[str]:
    return [
        line
        for file in sorted(output_dir.glob("part-*"))
        for line in file.read_text().splitlines()
    ]


def read_parsed_lines(data_dir: str, data_set: str) -> list[dict]:
    lines = [
        line
        for line in read_table_rows(data_dir, "flight_lines")
        if line["data_set"] == data_set
    ]
    parsed = [brute_force.parse_json_line(line["raw_line"]) for line in lines]
    return [
        line | flight | {"status": status}
        for line, (status, _, flight) in zip(lines, parsed)
    ]


def test_delay_study_writes_all_outputs(spark, odd_dir, json_files, tmp_path):
    output_dir = tmp_path / "study"
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    scratch_files = set(checkpoint_dir.rglob("*.parquet"))
    assert (
        run_cli("delay-study", json_files / "train", json_files / "test", output_dir)
        == 0
    )
    assert set(checkpoint_dir.rglob("*.parquet")) == scratch_files

    def read_output(name: str):
        return spark.read.parquet(str(output_dir / name))

    assert_matches_sql(
        CSV.read(spark, str(output_dir / "merged"), FLIGHT_SCHEMA),
        odd_dir,
        jobs_sql.MERGED_EXPORT,
    )
    assert_matches_sql(read_output("exploration"), odd_dir, jobs_sql.EXPLORATION_REPORT)
    for data_set in ("train", "test"):
        lines = [
            line
            for line in read_parsed_lines(odd_dir, data_set)
            if line["status"] != "blank"
        ]
        unusable_rows = [
            (line["raw_line"],)
            for line in lines
            if not brute_force.filter_usable([line])
        ]
        assert_same_rows(
            read_output("unusable")
            .filter(f"data_set = '{data_set}'")
            .select("raw_line"),
            unusable_rows,
        )
        counts = (
            read_output("unusable_counts").filter(f"data_set = '{data_set}'").collect()
        )
        assert sum(row["count"] for row in counts) == len(unusable_rows)
    expected_counts = {
        "longest_delays": 5,
        "class_shares": 5,
        "category_counts": 4,
        "depth_scores": 9,
        "holdout_metrics": 1,
    }
    assert {
        name: read_output(name).count() for name in expected_counts
    } == expected_counts
    delays = [
        line["depdelay"]
        for line in read_parsed_lines(odd_dir, "train")
        if brute_force.label(line) is not None
    ]
    assert_same_rows(
        read_output("longest_delays").select("place", "depdelay"),
        enumerate(sorted(delays)[:-6:-1], 1),
    )
    n_sampled = sum(
        row.n for row in read_output("class_shares").collect() if row.stage == "after"
    )
    root = read_output("model/nodes").filter("node_no = 0").first()
    assert (
        root.n_on_time + root.n_delayed
        == n_sampled
        == sum(row.n_valid for row in read_output("depth_scores").collect()) / 3
    )
    assert (
        read_output_lines(output_dir / "tree_text")[0]
        == f"  If ({root.feature} <= {root.threshold})"
    )
    assert (
        json.loads(*read_output_lines(output_dir / "tree_json"))["children"][1]["name"]
        == f"{root.feature} > {root.threshold}"
    )
    assert (
        read_output("features").count() == read_output("model/vocabulary").count() + 5
    )
    for column, n_distinct in read_output("category_counts").collect():
        counts = [
            row.n
            for row in read_output("model/vocabulary").collect()
            if row.column_name == column
        ]
        assert n_distinct == len(counts) + (sum(counts) < n_sampled)
    pairs = [
        (row.label, row.prediction) for row in read_output("predictions").collect()
    ]
    tp, fp, fn, tn = map(pairs.count, [(1, 1), (0, 1), (1, 0), (0, 0)])
    expected_metrics = (
        tp,
        fp,
        fn,
        tn,
        (tp + tn) / len(pairs),
        brute_force.weighted_f1(pairs),
    )
    assert_same_rows(read_output("holdout_metrics"), [expected_metrics])
    assert_same_rows(read_output("predictions"), flight_delay_job(spark, odd_dir))

    assert (
        run_cli(
            "score",
            output_dir / "model",
            table_path(odd_dir, "flights_test"),
            tmp_path / "scored",
        )
        == 0
    )
    scored_rows = brute_force.filter_usable(
        spark.read.parquet(str(tmp_path / "scored")).collect()
    )
    assert_same_rows(
        read_output("predictions").select("_id", "prediction"),
        [(row._id, row.prediction) for row in scored_rows],
    )


def test_delay_study_predictions(spark, data_dir, sample_dir):
    rows = flight_delay_job(spark, data_dir).collect()
    holdout = brute_force.filter_usable(read_parsed_lines(data_dir, "test"))
    assert_same_rows(
        [row[:2] for row in rows],
        [(flight["_id"], brute_force.label(flight)) for flight in holdout],
    )
    pairs = [(row.label, row.prediction) for row in rows]
    for max_depth, holdout_f1 in {row[3:] for row in rows}:
        assert max_depth in (4, 5, 6)
        assert holdout_f1 == pytest.approx(brute_force.weighted_f1(pairs))
    if data_dir == sample_dir:
        assert brute_force.mean_recall(pairs) >= 0.65


def test_holdout_data_does_not_leak_into_training(spark, odd_dir, tmp_path):
    lines = read_table_rows(odd_dir, "flight_lines")
    subset_lines = [
        line
        for line in lines
        if line["data_set"] == "train" or '"depdelay": 0.0' in line["raw_line"]
    ]
    subset_predictions = (
        flight_delay_job(spark, write_tables(tmp_path, {"flight_lines": subset_lines}))
        .drop("holdout_f1")
        .collect()
    )
    assert subset_predictions and Counter(subset_predictions) < Counter(
        flight_delay_job(spark, odd_dir).drop("holdout_f1").collect()
    )


def test_rules_cover_every_usable_flight_once(spark, data_dir, sample_dir):
    flights = brute_force.filter_usable(read_table_rows(data_dir, "flights_train"))
    rules = delay_rules_job(spark, data_dir).collect()
    pairs = []
    for rule in rules:
        labels = [
            brute_force.label(flight)
            for flight in flights
            if brute_force.matches_rule(flight, rule.rule)
        ]
        assert (rule.n_rows, rule.n_delayed) == (len(labels), sum(labels))
        pairs += [(label, rule.prediction) for label in labels]
    assert rules and len(pairs) == len(flights)
    if data_dir == sample_dir:
        assert brute_force.mean_recall(pairs) >= 0.65


def test_merge_export_writes_headers_and_requires_overwrite_flag(
    spark, json_files, tmp_path
):
    args = "merge-export", json_files / "train", json_files / "test", tmp_path / "csv"
    assert run_cli(*args) == 0
    assert {
        file.read_text().split("\n")[0] for file in (tmp_path / "csv").glob("part-*")
    } == {",".join(FLIGHT_COLUMNS)}
    assert run_cli(*args) == 1
    assert run_cli(*args, "--overwrite") == 0


def test_explore_writes_report_and_registers_temp_view(
    spark, odd_dir, json_files, tmp_path
):
    assert run_cli("explore", json_files / "train", tmp_path / "report") == 0
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "report")),
        odd_dir,
        jobs_sql.EXPLORATION_REPORT,
    )
    lines = [
        line
        for line in read_parsed_lines(odd_dir, "train")
        if line["status"] != "blank"
    ]
    expected = [[line[column] for column in FLIGHT_COLUMNS[1:]] for line in lines]
    assert_same_rows(spark.sql("SELECT * FROM train_flights"), expected)


def test_ad_hoc_sql_and_named_reports(spark, odd_dir, json_files, tmp_path):
    query = "SELECT count(depdelay) AS n FROM train_flights WHERE dofW = 1"
    assert (
        run_cli("sql", json_files / "train", tmp_path / "answer", "--query", query) == 0
    )
    expected_count = sum(
        line["dofw"] == 1 and line["depdelay"] is not None
        for line in read_parsed_lines(odd_dir, "train")
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "answer")), [(expected_count,)])

    assert (
        run_cli(
            "report", odd_dir, tmp_path / "report", "--name", "late_count_by_carrier"
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "report")),
        odd_dir,
        delays_sql.LATE_COUNT_BY_CARRIER,
    )


@pytest.mark.parametrize("job", ["load", "strict-load"])
def test_load_writes_valid_rows(spark, odd_dir, json_files, tmp_path, job):
    assert (
        run_cli(job, json_files / "train", tmp_path / "out", "--data-set", "train") == 0
    )
    lines = read_parsed_lines(odd_dir, "train")
    rejected_files = {
        line["file_name"]
        for line in lines
        if line["status"] not in ("ok", "blank") and job == "strict-load"
    }
    columns = "line_no", "data_set", *FLIGHT_COLUMNS
    valid_lines = [
        line
        for line in lines
        if line["status"] == "ok" and line["file_name"] not in rejected_files
    ]
    loaded_df = spark.read.parquet(str(tmp_path / "out" / "flights")).select(*columns)
    assert valid_lines
    assert_same_rows(
        loaded_df, [[line[column] for column in columns] for line in valid_lines]
    )


def test_training_set_writes_vocabulary_and_unusable_rows(spark, odd_dir, tmp_path):
    output_dir = tmp_path / "set"
    assert (
        run_cli("training-set", table_path(odd_dir, "flights_train"), output_dir) == 0
    )
    flights = read_table_rows(odd_dir, "flights_train")
    complete_rows = [
        row
        for row in brute_force.filter_usable(flights)
        if None not in map(row.get, FEATURES.categories)
    ]
    counts = dict(spark.read.parquet(str(output_dir / "unusable_counts")).collect())
    assert set(counts) == {"no_label", "missing_number", "missing_category"}
    assert (
        sum(counts.values())
        == spark.read.parquet(str(output_dir / "unusable")).count()
        == len(flights) - len(complete_rows)
    )
    vocabulary = Vocabulary.load(
        spark, str(output_dir / "vocabulary"), FEATURES.categories
    )
    assert (
        spark.read.parquet(str(output_dir / "vectors")).first().n_slots
        == sum(vocabulary.sizes.values()) + 5
    )


def test_photo_join_writes_plain_tsv(spark, tmp_path, capsys):
    photo_lines = [
        "UserId,PhotoId,Filter,Likes",
        "1,p,f,5",
        "2,p,f,6",
        "3,lone,f,7",
        "4,p",
    ]
    write_lines(tmp_path / "photos" / "a.csv", photo_lines)
    write_lines(
        tmp_path / "times" / "a.csv",
        ["PhotoId,CreatedDtTime", "p,2022-01-01 10:00:00", ",never"],
    )
    args = "photo-join", tmp_path / "photos", tmp_path / "times", tmp_path / "out"

    assert run_cli(*args) == 0
    assert sorted(read_output_lines(tmp_path / "out" / "joined")) == [
        "p\t2022-01-01 10:00:00\t5",
        "p\t2022-01-01 10:00:00\t6",
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "rejected"))
    assert_same_rows(
        rejected_df.selectExpr(
            "side",
            "substring_index(file_name, '/', -2)",
            "line_no",
            "verdict",
            "raw_line",
        ),
        [
            ("photos", "photos/a.csv", 5, "short", "4,p"),
            ("times", "times/a.csv", 3, "empty_field", ",never"),
        ],
    )
    assert run_cli(*args) == 1
    assert "exists already" in capsys.readouterr().err


def test_failed_photo_join_leaves_no_output(spark, odd_dir, tmp_path, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full")

    photos_path = table_path(odd_dir, "photo_lines")
    times_path = table_path(odd_dir, "photo_time_lines")
    assert (
        run_cli("photo-join", tmp_path / "missing", times_path, tmp_path / "out") == 1
    )
    monkeypatch.setattr(DelimitedFormat, "write", raise_disk_full)
    assert run_cli("photo-join", photos_path, times_path, tmp_path / "out") == 1
    assert list(tmp_path.iterdir()) == []


def test_incremental_join_appends_only_new_pairs(spark, tmp_path):
    def run_batch():
        paths = (str(tmp_path / name) for name in ("photos", "times", "out"))
        return run_incremental_photo_join(spark, *paths).select(
            "photo_line", "time_line", "created_dt", "likes"
        )

    write_lines(
        tmp_path / "photos" / "1.csv",
        ["UserId,PhotoId,Filter,Likes", "1,a,f,10", "1,b,f,20"],
    )
    write_lines(tmp_path / "times" / "1.csv", ["a,first", "c,early"])
    assert_same_rows(run_batch(), [(2, 1, "first", "10")])

    write_lines(tmp_path / "photos" / "2.csv", ["short", "1,c,f,30", "1,a,f,11"])
    write_lines(tmp_path / "times" / "2.csv", ["b,late"])
    expected = [
        (2, 1, "first", "10"),
        (3, 1, "late", "20"),
        (2, 2, "early", "30"),
        (3, 1, "first", "11"),
    ]
    assert_same_rows(run_batch(), expected)
    assert spark.read.parquet(str(tmp_path / "out" / "batch=1" / "pairs")).count() == 3

    assert_same_rows(run_batch(), expected)
    assert not (tmp_path / "out" / "batch=2").exists()
