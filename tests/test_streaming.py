"""Test that streams restart without data loss or duplicates and that their final results match the reference SQL."""

import json
import os
import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from aerolens.cli import main
from aerolens.plans import photos_sql
from aerolens.runtime import folders
from aerolens.sources.arrivals import read_parquet_stream
from aerolens.sources.lines import stream_lines
from aerolens.sources.tables import SCHEMAS, read_table, table_path
from aerolens.streaming import (
    ingest,
    monitoring,
    photo_joins,
    streaming_sql,
    tree_refresh,
    upsert,
)
from aerolens.streaming.batches import BatchFolders
from aerolens.streaming.history import BatchHistory
from aerolens.streaming.replay import replay_lines, replay_rows, replay_table
from aerolens.trees.nodes import build_node_table
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    build_distance_tree,
    get_physical_plan,
    read_table_rows,
    write_lines,
    write_rows,
)

# Maps each CLI command to its input tables, output reader, and reference SQL for the final result.
STREAMING_JOBS = {
    "ingest": (["flight_lines"], ingest.read_ingested, streaming_sql.INGESTED_FLIGHTS),
    "upsert": (
        ["flight_lines"],
        upsert.read_current_flights,
        streaming_sql.CURRENT_FLIGHTS,
    ),
    "carrier-delays": (
        ["flights_train"],
        monitoring.read_carrier_delays,
        streaming_sql.CARRIER_DELAYS,
    ),
    "alerts": (
        ["flights_test", "saved_trees"],
        monitoring.read_delay_alerts,
        streaming_sql.DELAY_ALERTS,
    ),
    "model-quality": (
        ["flights_test", "saved_trees"],
        monitoring.read_model_quality,
        streaming_sql.DAILY_MODEL_QUALITY,
    ),
    "photo-stream": (
        ["photos", "photo_times"],
        photo_joins.read_photo_pairs,
        photos_sql.PHOTO_TIME_JOIN,
    ),
}


def remove_last_commit(output: Path) -> None:
    """Delete the latest checkpoint commit to simulate a job that stopped between writing and committing a batch."""
    commits_dir = output / "checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_batch_reprocessing_is_idempotent(spark, odd_dir, tmp_path, job):
    tables, read_output, sql = STREAMING_JOBS[job]
    output = tmp_path / "output"

    def prepare_input(table: str, split_index: int) -> str:
        if table == "saved_trees":
            return table_path(odd_dir, table)
        input_dir = table_path(str(tmp_path), table)
        write_rows(
            Path(input_dir, f"{split_index}.parquet"),
            read_table_rows(odd_dir, table)[split_index::2],
            SCHEMAS[table],
        )
        return input_dir

    for split_index in (1, 0):
        assert (
            main(
                [
                    job,
                    *(prepare_input(table, split_index) for table in tables),
                    str(output),
                ]
            )
            == 0
        )
        assert read_output(spark, str(output)).count() > 0
        remove_last_commit(output)
    assert_matches_sql(read_output(spark, str(output)), odd_dir, sql)


def test_partially_written_batch_is_retried_on_restart(spark, tmp_path, monkeypatch):
    write_lines(
        tmp_path / "in" / "1.json",
        ['{"_id": "a"}', "", "broken", '{"_id": "b", "dofW": "x"}'],
    )
    output = str(tmp_path / "output")
    original_move = folders.move

    def fail_on_publish(spark, source, destination):
        if destination.endswith("batch=0"):
            raise OSError("lost the connection")
        original_move(spark, source, destination)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(folders, "move", fail_on_publish)
        ingest.start_ingest(
            stream_lines(spark, str(tmp_path / "in"), "train"), output
        ).awaitTermination()
    assert ingest.read_ingested(spark, output).count() == 0

    ingest.start_ingest(
        stream_lines(spark, str(tmp_path / "in"), "train"), output
    ).awaitTermination()
    ingested_df = ingest.read_ingested(spark, output).select(
        "line_no", "data_set", "_id"
    )
    assert_same_rows(ingested_df, [(1, "train", "a"), (4, "train", "b")])
    assert_same_rows(
        ingest.read_quarantine(spark, output).select("line_no", "raw_line"),
        [(3, "broken")],
    )


def test_ingests_file_with_old_modification_time(spark, tmp_path):
    for name, days_old in (("prompt", 0), ("held up", 400)):
        file = tmp_path / "in" / name
        write_lines(file, [json.dumps({"_id": name})])
        os.utime(file, (0, file.stat().st_mtime - days_old * 86_400))
        assert main(["ingest", str(file.parent), str(tmp_path / "out")]) == 0
    assert_same_rows(
        ingest.read_ingested(spark, str(tmp_path / "out")).select("_id"),
        [("prompt",), ("held up",)],
    )


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path):
    (tmp_path / "in").mkdir()
    query = ingest.start_ingest(
        stream_lines(spark, str(tmp_path / "in")), str(tmp_path / "out"), "1 second"
    )
    try:
        for n_files in (1, 2):
            write_lines(tmp_path / "staged", ["{}"])
            (tmp_path / "staged").rename(tmp_path / "in" / f"{n_files}.json")
            query.processAllAvailable()
            assert ingest.read_ingested(spark, str(tmp_path / "out")).count() == n_files
    finally:
        query.stop()


def test_upsert_ignores_stale_records_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    files = {
        "2.json": [
            '{"_id": "A_2023-01-02_1", "dist": 1}',
            '{"_id": "A_2023-02-06_2", "dist": 2, "dofW": 1}',
        ],
        "3.json": ['{"_id": "A_2023-02-06_2", "dist": 3}'],
        "1.json": ['{"_id": "A_2023-02-06_2", "dist": 4}'],
        "4.json": ["broken"],
    }
    for name, lines in files.items():
        write_lines(tmp_path / "in" / name, lines)
        upsert.start_upsert(
            stream_lines(spark, str(tmp_path / "in")), str(tmp_path / "out")
        ).awaitTermination()
    current_df = upsert.read_current_flights(spark, str(tmp_path / "out"))
    assert_same_rows(current_df.select("dist", "dofw"), [(1.0, None), (3.0, None)])
    version_counts = Counter(
        partition.name for partition in tmp_path.glob("out/batch=*/records/part=*")
    )
    assert version_counts == {"part=2023-01-02": 1, "part=2023-02-06": 3}


def test_upsert_deduplicates_redelivered_line(spark, tmp_path):
    line = {
        "file_name": "f",
        "line_no": 1,
        "data_set": "train",
        "raw_line": '{"_id": "undated"}',
    }
    input_dir = tmp_path / "inbox.parquet"
    output = str(tmp_path / "out")
    for delivery in range(3):
        write_rows(input_dir / f"{delivery}.parquet", [line], SCHEMAS["flight_lines"])
        upsert.start_upsert(
            stream_lines(spark, str(input_dir)), output
        ).awaitTermination()
    assert upsert.read_current_flights(spark, output).count() == 1


@pytest.mark.parametrize("n_files", [1, 7])
def test_replay_produces_multiple_batches(spark, sample_dir, tmp_path, n_files):
    flights = read_table(spark, sample_dir, "flights_train")
    output = str(tmp_path / "out")
    flights.repartition(n_files).write.parquet(
        table_path(str(tmp_path), "flights_train")
    )
    monitoring.start_carrier_delays(
        replay_table(spark, str(tmp_path), "flights_train"), output
    ).awaitTermination()
    batch_folders = BatchFolders(spark, output)
    batch_metrics = [
        batch_folders.read("figures", "n_flights bigint", [batch_id])
        for batch_id in batch_folders.batch_ids()
    ]
    totals = [df.groupBy().sum().first()[0] for df in batch_metrics]
    assert (
        len(set(totals)) >= 3
        and totals == sorted(totals)
        and totals[-1] == flights.count()
    )


def test_replay_splits_large_tables_into_more_batches(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("aerolens.streaming.replay.MAX_BATCH_BYTES", 100_000)
    source_path = table_path(str(tmp_path), "flights_train")
    output = str(tmp_path / "out")
    read_table(spark, sample_dir, "flights_train").repartition(12).write.parquet(
        source_path
    )
    monitoring.start_carrier_delays(
        replay_table(spark, str(tmp_path), "flights_train"), output
    ).awaitTermination()
    assert len(BatchFolders(spark, output).batch_ids()) >= 6
    assert_matches_sql(
        monitoring.read_carrier_delays(spark, output),
        sample_dir,
        streaming_sql.CARRIER_DELAYS,
    )

    n_batches = len(
        list(
            replay_rows(
                spark.read.parquet(source_path), str(tmp_path / "inbox"), n_waves=2
            )
        )
    )
    sizes = [
        pq.read_table(tmp_path / "inbox" / f"wave-{batch_id}").num_rows
        for batch_id in range(n_batches)
    ]
    assert (
        n_batches >= 5
        and max(sizes) - min(sizes) <= 1
        and sum(sizes) == pq.read_table(source_path).num_rows
    )


@pytest.mark.parametrize(
    "n_lines, sizes", [(60, [10, 25, 25]), (10_730, [10, 80, 640, 5000, 5000])]
)
def test_first_replay_batch_size_is_independent_of_table_size(
    spark, tmp_path, n_lines, sizes
):
    lines = spark.range(n_lines).selectExpr(
        "string(id div 4000) AS file_name", "id % 4000 + 1 AS line_no", "id"
    )
    list(replay_lines(lines, str(tmp_path), n_waves=2, first_wave=10))
    batches = [
        sorted(pq.read_table(batch_dir)["id"].to_pylist())
        for batch_dir in sorted(tmp_path.glob("wave-*"))
    ]
    assert list(map(len, batches)) == sizes and sum(batches, []) == list(range(n_lines))


def test_streaming_scoring_with_tree_too_large_to_compile(spark, odd_dir, tmp_path):
    flights = brute_force.filter_usable(read_table_rows(odd_dir, "flights_test"))
    write_rows(tmp_path / "in" / "0.parquet", flights, SCHEMAS["flights_test"])
    nodes = build_node_table(spark, {0: build_distance_tree().renumbered()})
    for start_query, output in (
        (monitoring.start_delay_alerts, "alerts"),
        (monitoring.start_model_quality, "quality"),
    ) * 2:
        stream_df = read_parquet_stream(
            spark, str(tmp_path / "in"), SCHEMAS["flights_test"]
        )
        start_query(stream_df, nodes, str(tmp_path / output)).awaitTermination()
        remove_last_commit(tmp_path / output)
    alerts = [(flight["_id"], 0.75) for flight in flights if flight["dist"] % 3 == 0]
    assert_same_rows(
        monitoring.read_delay_alerts(spark, str(tmp_path / "alerts"))[
            "_id", "p_delayed"
        ],
        alerts,
    )
    quality_df = monitoring.read_model_quality(spark, str(tmp_path / "quality"))
    assert_same_rows(
        quality_df.selectExpr("sum(tp + fp)", "sum(fn + tn)"),
        [(len(alerts), len(flights) - len(alerts))],
    )


def test_long_join_history_is_compacted_and_joined_without_shuffle(
    spark, sample_dir, tmp_path, monkeypatch, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.shuffle.partitions", 2)
    output = str(tmp_path / "out")
    plans = {}
    failing_batch_ids = [15]
    original_lookup = BatchHistory.partners_in_runs
    original_merge = BatchHistory.merge_if_due

    def lookup_and_record_plan(history, *args):
        matches_df = original_lookup(history, *args)
        plans[history.batch.batch_id] = (
            "" if matches_df is None else get_physical_plan(matches_df)
        )
        return matches_df

    def merge_and_inject_failure(history, new_rows):
        original_merge(history, new_rows)
        if history.batch.batch_id in failing_batch_ids:
            raise OSError(
                f"stopped during the merge of batch {failing_batch_ids.pop()}"
            )

    def run_join() -> None:
        reader = spark.readStream.option("maxFilesPerTrigger", 1)
        streams = [
            reader.schema(SCHEMAS[table]).parquet(str(tmp_path / table))
            for table in ("photos", "photo_times")
        ]
        photo_joins.start_photo_join(*streams, output).awaitTermination()

    monkeypatch.setattr(BatchHistory, "partners_in_runs", lookup_and_record_plan)
    monkeypatch.setattr(BatchHistory, "merge_if_due", merge_and_inject_failure)
    for table in ("photos", "photo_times"):
        rows = read_table_rows(sample_dir, table)
        for file_index in range(30):
            write_rows(
                tmp_path / table / f"{file_index}.parquet",
                rows[file_index::30],
                SCHEMAS[table],
            )
    with pytest.raises(StreamingQueryException, match="stopped during"):
        run_join()
    run_join()

    assert_matches_sql(
        photo_joins.read_photo_pairs(spark, output),
        sample_dir,
        photos_sql.PHOTO_TIME_JOIN,
    )
    assert [
        plans[batch_id].count("Bucketed: true") for batch_id in range(0, 30, 4)
    ] == [0, 1, 2, 3, 1, 2, 3, 4]
    assert not any(
        re.search(r"Exchange .*\n(.*(Filter|Project) .*\n)*.*Bucketed", plan)
        for plan in plans.values()
    )
    assert all(table.isTemporary for table in spark.catalog.listTables())


def test_expiring_join_reports_and_evicts_expired_rows(spark, tmp_path):
    output = tmp_path / "out"

    def run_batch(batch_id: int, photo_keys: list, time_keys: list) -> None:
        streams = []
        for table, ids in (("photos", photo_keys), ("photo_times", time_keys)):
            write_rows(
                tmp_path / table / f"{batch_id}.parquet",
                [{"photo_id": key} for key in ids],
                SCHEMAS[table],
            )
            streams.append(
                spark.readStream.schema(SCHEMAS[table]).parquet(str(tmp_path / table))
            )
        photo_joins.start_photo_join(
            *streams, str(output), patience=2
        ).awaitTermination()

    run_batch(
        0,
        ["hot"] * 20 + ["photo first", "too early", None, ""],
        ["hot", "time first", "lone", "lone", ""],
    )
    run_batch(1, ["time first"], [])
    run_batch(2, [], ["photo first"])
    remove_last_commit(output)
    run_batch(3, ["hot"], ["too early"])
    run_batch(4, ["new"], [])

    outcomes = photo_joins.read_join_outcomes(spark, str(output)).select(
        "outcome", "side", "photo_id"
    )
    assert Counter(map(tuple, outcomes.collect())) == {
        ("joined", "both", "hot"): 20,
        ("joined", "both", "photo first"): 1,
        ("joined", "both", "time first"): 1,
        ("overdue", "photos", "too early"): 1,
        ("overdue", "times", "lone"): 2,
        ("waiting", "photos", "hot"): 1,
        ("waiting", "photos", "new"): 1,
        ("waiting", "times", "too early"): 1,
        ("no_id", "photos", None): 1,
        ("no_id", "photos", ""): 1,
        ("no_id", "times", ""): 1,
    }

    # Batch 0 has expired and is no longer read, so corrupting its files must not affect the join.
    for file in output.glob("batch=0/arrivals/part-*"):
        file.write_bytes(b"spoiled for the test")
    run_batch(5, [], ["new"])
    assert (
        photo_joins.read_photo_pairs(spark, str(output))
        .filter("photo_id = 'new'")
        .count()
        == 1
    )


@pytest.mark.parametrize("case", ["sample", "odd", "empty", "huge"])
def test_expiring_join_of_replayed_tables_matches_brute_force(
    spark, tmp_path, monkeypatch, request, case
):
    if case == "huge":
        request.getfixturevalue("as_if_huge")
    data_dir = request.getfixturevalue("odd_dir" if case == "huge" else f"{case}_dir")
    monkeypatch.setattr(photo_joins, "scratch_path", lambda *_: str(tmp_path))

    outcomes = photo_joins.stream_photo_join_with_expiry(spark, data_dir)

    photos, times = (
        [
            row | {"batch": batch_id}
            for batch_id in range(4)
            for row in pq.read_table(input_dir / f"wave-{batch_id}").to_pylist()
        ]
        for input_dir in (tmp_path / "photos", tmp_path / "times")
    )
    for replayed_rows, table in ((photos, "photos"), (times, "photo_times")):
        assert [row["photo_id"] for row in replayed_rows] == [
            row["photo_id"] for row in read_table_rows(data_dir, table)
        ]
    assert_same_rows(
        outcomes,
        brute_force.expected_join_outcomes(photos, times, patience=1, last_batch=3),
    )


def test_tree_refresh_trains_only_on_earlier_training_data(spark, odd_dir, tmp_path):
    lines = read_table_rows(odd_dir, "flight_lines")
    files = "train-0", "test-0", "train-1", "test-1"
    batches = [[line for line in lines if line["file_name"] == name] for name in files]
    input_dir = tmp_path / "inbox.parquet"
    output = tmp_path / "out"
    policy = tree_refresh.RefreshPolicy(min_new_flights=10, window=2, max_depth=2)
    for batch_id, batch in enumerate(batches):
        write_rows(input_dir / f"{batch_id}.parquet", batch, SCHEMAS["flight_lines"])
        tree_refresh.start_tree_refresh(
            stream_lines(spark, str(input_dir)), str(output), policy
        ).awaitTermination()
        remove_last_commit(output)

    def parse_records(batch: list[dict]) -> list[dict]:
        parsed = [
            (line, *brute_force.parse_json_line(line["raw_line"])) for line in batch
        ]
        return [
            line | flight
            for line, status, _, flight in parsed
            if status in ("ok", "bad_field")
        ]

    trees = {
        batch_id: brute_force.grow_reference_tree(
            brute_force.downsample_by_id(parse_records(batches[batch_id])), 2
        )
        for batch_id in (0, 2)
    }
    expected = []
    for batch, model_id in zip(batches, (None, 0, 0, 2)):
        for flight in parse_records(batch):
            is_scorable = model_id is not None and brute_force.has_numbers(flight)
            p_delayed = (
                brute_force.predict_delay_probability(trees[model_id], flight)
                if is_scorable
                else None
            )
            expected.append(
                (flight["file_name"], flight["line_no"], model_id, p_delayed)
            )
    scored_df = tree_refresh.read_scored_flights(spark, str(output))
    assert_same_rows(
        scored_df.select("file_name", "line_no", "model_id", "p_delayed"), expected
    )
    assert tree_refresh.read_refreshed_trees(spark, str(output)).count() == sum(
        map(len, trees.values())
    )


def test_refreshed_trees_meet_recall_threshold_on_sample_holdout(spark, sample_dir):
    scored_df = tree_refresh.stream_tree_refresh(spark, sample_dir)
    assert scored_df.filter("model_id IS NULL").count() <= 150
    assert scored_df.select("model_id").dropna().distinct().count() >= 2
    holdout = (
        scored_df.filter("data_set = 'test'").select("label", "prediction").dropna()
    )
    assert brute_force.mean_recall(holdout.collect()) > 0.65
