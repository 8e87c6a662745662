import os
from pathlib import Path

import pytest

from aerolens.runtime.session import build_session
from tests import odd_rows
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "aerolens tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # A time zone with daylight saving exposes accidental conversions of timezone-naive timestamps.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), odd_rows.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return a data directory in which every table except ``saved_trees`` is empty."""
    tables = {
        name: rows if name == "saved_trees" else []
        for name, rows in odd_rows.build_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_huge(monkeypatch, settings):
    """Lower every size threshold so that small tables exercise the code paths for very large ones."""
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    settings("spark.sql.execution.arrow.useLargeVarTypes", True)
    monkeypatch.setattr("aerolens.operators.joins.MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr("aerolens.operators.vocabulary.MAX_INLINE_VALUES", 2)
    monkeypatch.setattr("aerolens.trees.nodes.MAX_COMPILED_NODES", 2)
    monkeypatch.setattr("aerolens.trees.rules.MAX_COMPILED_RULES", 2)
    monkeypatch.setattr("aerolens.trees.training_rows.MAX_COUNTS_PER_TASK", 2)
    monkeypatch.setattr("aerolens.trees.training_rows.BLOCK_BYTES", 8000)
