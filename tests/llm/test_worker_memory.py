"""Tests that Python workers limit peak memory usage and release memory after use. All test data is synthetic."""

import tracemalloc
from unittest.mock import Mock

import numpy as np
import pyarrow as pa

from aerolens.llm import shared_passages, workers
from aerolens.llm.packed_records import RecordExchange


def test_partition_passages_has_bounded_peak_memory():
    rng = np.random.default_rng(0)
    chunks = [rng.bytes(4096) for _ in range(512)]
    batch = pa.record_batch(
        {"doc_id": np.arange(512), "start": np.zeros(512, np.int32), "bytes": chunks}
    )
    tracemalloc.start()
    try:
        shared_passages._partition_passages(
            RecordExchange({"doc_id": "i8", "digest": "u8"}, 8), 50, batch
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 16 * batch.nbytes


def test_map_groups_releases_memory_after_large_group(spark, monkeypatch):
    mock_df = Mock(sparkSession=spark)
    mock_release = Mock()
    monkeypatch.setattr(workers, "_release_memory", mock_release)
    workers.map_groups(
        mock_df, ["key"], lambda group: {"n": [group.num_rows]}, "n bigint"
    )
    group_udf, _ = mock_df.groupBy().applyInArrow.call_args.args
    assert group_udf(pa.table({"key": np.zeros(10**5)})).to_pylist() == [{"n": 10**5}]
    mock_release.assert_called_once()


def test_small_batches_preserve_row_count(spark):
    df = spark.range(4000, numPartitions=1).selectExpr("repeat('x', 1000) AS text")
    batch_sizes = workers.map_batches(
        df, lambda batch: {"n": [batch.num_rows]}, "n bigint", small=True
    ).collect()
    assert (
        sum(row.n for row in batch_sizes) == 4000
        and max(row.n for row in batch_sizes) < 1000
    )
