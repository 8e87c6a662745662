"""Tests for line numbering, delimited exports, and atomic publishing of output directories."""

import gzip
import math
import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from aerolens.runtime.folders import publish, read_parquet_paths, write_tables
from aerolens.runtime.scratch import (
    checkpoint_dataframe,
    scratch_path,
    scratch_tables,
    get_checkpoint_dir,
)
from aerolens.runtime.sizing import create_local_dataframe
from aerolens.sources.exports import CSV, TSV
from aerolens.sources.lines import numbered, read_lines
from tests import odd_rows
from tests.support import assert_same_rows, write_lines


@pytest.mark.parametrize("huge", [False, True])
def test_lines_are_numbered_across_input_splits(
    spark, tmp_path, settings, request, huge
):
    if huge:
        request.getfixturevalue("as_if_huge")
    settings("spark.sql.files.maxPartitionBytes", 700)
    settings("spark.sql.files.openCostInBytes", 10)
    write_lines(
        tmp_path / "long file.txt",
        [f"{line_no} {'x' * (line_no % 9)}" for line_no in range(1, 801)],
    )
    write_lines(tmp_path / "short.txt", ["1", "2"])
    write_lines(tmp_path / "empty.txt", [])
    (tmp_path / "packed.txt.gz").write_bytes(gzip.compress(b"1\r\n2\r\n3"))

    with numbered(read_lines(spark, str(tmp_path))) as lines_df:
        # Change the input split size to simulate the different splits planned after an executor is lost.
        settings("spark.sql.files.maxPartitionBytes", 450)
        rows = lines_df.collect()

    assert len(rows) == 805
    assert all(row.line_no == int(row.raw_line.split()[0]) for row in rows)


@pytest.mark.parametrize("file_format", [CSV, TSV])
def test_delimited_export_round_trip(spark, tmp_path, file_format):
    rng = random.Random(3)
    texts = [
        *odd_rows.EDGE_CASE_STRINGS,
        None,
        "a",
        "b",
        *("".join(rng.choices(',"\t\\ #\r\n\0é', k=3)) for _ in range(400)),
    ]
    numbers = [None, math.nan, math.inf, -0.1, 1e300, 5e-324]
    rows = [
        (rng.choice(texts), rng.choice(numbers), rng.choice(texts)) for _ in range(3000)
    ]
    rows += [(None, None, None), (" ", None, " "), ("a", None, "b")]
    schema = "a string, x double, b string"
    path = str(tmp_path / "export")

    file_format.write(create_local_dataframe(spark, rows, schema), path)

    assert_same_rows(
        file_format.read(spark, path, schema),
        [(a or None, x, b or None) for a, x, b in rows],
    )


def test_publish_cleans_up_on_failure(spark, tmp_path):
    with pytest.raises(RuntimeError), publish(
        spark, str(tmp_path / "out")
    ) as staging_dir:
        spark.range(3).write.parquet(f"{staging_dir}/first")
        assert not (tmp_path / "out").exists()
        raise RuntimeError
    assert list(tmp_path.iterdir()) == []


def test_publish_rejects_existing_or_concurrently_created_output(spark, tmp_path):
    output_dir = tmp_path / "out"
    with pytest.raises(FileExistsError), publish(spark, str(output_dir)) as staging_dir:
        spark.range(3).write.parquet(staging_dir)
        write_lines(output_dir / "theirs", ["kept"])
    with pytest.raises(FileExistsError), publish(spark, str(output_dir)):
        pytest.fail("the block must not run")
    assert [file.name for file in tmp_path.rglob("*")] == ["out", "theirs"]


def test_overwrite_backs_up_previous_output(spark, tmp_path):
    output_dir = tmp_path / "out"
    write_lines(output_dir / "old", ["kept"])
    with pytest.raises(RuntimeError), publish(spark, str(output_dir), overwrite=True):
        raise RuntimeError
    assert (output_dir / "old").exists()

    with publish(spark, str(output_dir), overwrite=True) as staging_dir:
        spark.range(3).write.parquet(staging_dir)

    assert spark.read.parquet(str(output_dir)).count() == 3
    assert [file.read_text() for file in tmp_path.glob(".out.replaced-*/old")] == [
        "kept\n"
    ]


def test_empty_tables_are_readable(spark, tmp_path):
    write_tables(
        spark.range(3).selectExpr("id", "'full' AS table"),
        str(tmp_path / "out"),
        ["full", "empty"],
    )
    counts = [
        read_parquet_paths(spark, [str(tmp_path / "out" / name)], "id bigint").count()
        for name in ("full", "empty")
    ]
    assert counts == [3, 0]


def test_intermediate_data_is_written_under_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert Path(scratch_path(spark, "x").removeprefix("file:")).is_relative_to(
        checkpoint_dir
    )
    assert checkpoint_dataframe(spark.range(3)).count() == 3
    assert Path(
        spark.sparkContext.getCheckpointDir().removeprefix("file:")
    ).is_relative_to(checkpoint_dir)


def test_scratch_tables_are_deleted_on_exit_and_preserve_session_config(spark):
    original_conf = spark.conf.getAll
    with scratch_tables(spark) as materialize:
        scratch_df = materialize(spark.range(10).repartition(3))
        files = [Path(file.removeprefix("file://")) for file in scratch_df.inputFiles()]
        assert scratch_df.count() == 10 and all(map(Path.exists, files))
    assert not any(map(Path.exists, files)) and spark.conf.getAll == original_conf


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
