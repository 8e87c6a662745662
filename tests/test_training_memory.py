"""Test that Python worker memory stays bounded during training, regardless of the number of rows per task."""

import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from aerolens.operators.features import FeatureSet
from aerolens.trees import blocks
from aerolens.trees.blocks import Condition
from aerolens.trees.training_rows import BLOCK_BYTES, packed

ALL_ROWS_CONDITION = Condition("label", None, 1, at_most=True)


def create_labeled_table(n_rows: int, n_values: int) -> pa.Table:
    ids = np.arange(n_rows)
    return pa.table(
        {"x": (ids % n_values).astype(float), "label": (ids % 3 == 0).astype(float)}
    )


def count_segments(table: pa.Table, segments: list) -> list[dict]:
    packed_blocks = blocks.pack(table.to_batches(50), max_bytes=1)
    return pa.Table.from_batches(
        blocks.count(packed_blocks, segments, ["x"], {})
    ).to_pylist()


def test_task_aggregates_counts_across_blocks():
    counts = count_segments(create_labeled_table(2100, 7), [(ALL_ROWS_CONDITION,)])
    assert sorted((row["value"], row["n"], row["n_delayed"]) for row in counts) == [
        (x, 300, 100) for x in range(7)
    ]


@pytest.mark.parametrize(
    "limit, most",
    [("MAX_TALLY_BYTES", 0), ("MAX_TALLY_BYTES", 9000), ("MAX_TALLY_VALUES", 120)],
)
def test_counts_remain_exact_when_flushed_early(monkeypatch, limit, most):
    monkeypatch.setattr(blocks, limit, most)
    segments = [
        (ALL_ROWS_CONDITION,),
        (ALL_ROWS_CONDITION, Condition("x", None, 99, at_most=True)),
    ]
    counts = count_segments(create_labeled_table(2400, 400), segments)
    n = Counter()
    n_delayed = Counter()
    for row in counts:
        n[row["segment"], row["value"]] += row["n"]
        n_delayed[row["segment"], row["value"]] += row["n_delayed"]
    group_keys = [(0, x) for x in range(400)] + [(1, x) for x in range(100)]
    assert len(counts) > len(group_keys)
    assert (n, n_delayed) == (
        dict.fromkeys(group_keys, 6),
        dict.fromkeys(group_keys, 2),
    )


def test_counting_peak_memory_does_not_scale_with_row_count():
    def measure_peak_bytes(n_rows: int) -> int:
        packed_blocks = list(
            blocks.pack(
                create_labeled_table(n_rows, 1000).to_batches(10_000), BLOCK_BYTES
            )
        )
        tracemalloc.start()
        try:
            list(blocks.count(packed_blocks, [(ALL_ROWS_CONDITION,)], ["x"], {}))
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(4_000_000) < 1.2 * measure_peak_bytes(1_200_000)


def test_cached_blocks_are_read_in_bounded_arrow_batches(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    df = spark.range(1_500_000, numPartitions=1).selectExpr(
        *[f"id % 300 AS {x}" for x in "abcde"], "id % 2 AS label"
    )
    with packed(df, FeatureSet(categories=(), numbers=tuple("abcde"))) as training_data:
        sizes = [
            size
            for (size,) in training_data.blocks.mapInArrow(
                get_batch_sizes, "size bigint"
            ).collect()
        ]
    assert max(sizes) < 5 * 2**20 < sum(sizes) / 3
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
