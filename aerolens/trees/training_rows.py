"""Cached training data for repeated histogram aggregation.

The rows are cached as compact blocks, at one or two bytes per value. Tree training, validation and vocabulary
building all compute histograms over these blocks, so the input is scanned only once.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.functions.columns import item_at
from aerolens.operators.features import FeatureSet
from aerolens.operators.profiling import estimate_distinct
from aerolens.operators.ranking import with_preceding_aggregates
from aerolens.operators.vocabulary import Vocabulary
from aerolens.runtime.scratch import cached, limit_arrow_batch_size
from aerolens.runtime.sizing import coalesce_partitions
from aerolens.trees import blocks
from aerolens.trees.blocks import Condition, Segment
from aerolens.trees.nodes import Step

cloudpickle.register_pickle_by_value(blocks)

# Default value of ``max_bins``.
MAX_BINS = 7000

# Bytes of unpacked input that a Python worker buffers at a time.
BLOCK_BYTES = 8 * 2**20
# Maximum number of partial counts for one column, across all blocks, that a single task sorts.
MAX_COUNTS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class TrainingRows:
    """Labelled rows with one or more subsets, each of which can be used to train a tree. See :func:`packed`.

    ``class_counts`` holds the on-time and delayed row counts per subset, and ``n_values`` the approximate distinct
    count per subset and numeric feature. ``bin_edges`` holds the upper bin edges per subset and binned feature.
    ``is_large`` is true if any column has too many partial counts for a single task.
    """

    features: FeatureSet
    blocks: DataFrame
    class_counts: Sequence[tuple[int, int]]
    n_values: Mapping[tuple[int, str], int]
    bin_edges: Mapping[Condition, Mapping[str, Sequence[float]]]
    is_large: bool

    @property
    def spark(self) -> SparkSession:
        return self.blocks.sparkSession

    def segment(
        self, subset: int, steps: Sequence[Step] = (), inside: bool = True
    ) -> Segment:
        """Return the segment of rows inside (or outside) a subset that follow the tree path ``steps``."""
        return _subset_condition(subset, inside), *self.conditions(steps)

    def conditions(self, steps: Sequence[Step]) -> list[Condition]:
        """Return the split conditions along the tree path ``steps``."""
        return [
            Condition(
                *self.features.resolve(step.feature), step.threshold, step.side == "L"
            )
            for step in steps
        ]

    def histogram(
        self, segments: Sequence[Segment], columns: Sequence[str]
    ) -> DataFrame:
        """Count all rows (``n``) and delayed rows (``n_delayed``) per segment, ``column_name`` and non-null value.

        ``segment`` is an index into ``segments``. Numeric values are in ``value``, categorical ones in ``category``.
        """
        counts = _count(self.blocks, segments, columns, self.bin_edges)
        if not self.is_large:
            # Repartition once so that the aggregation and any per-column window share a single shuffle.
            n_partitions = min(
                self.spark.sparkContext.defaultParallelism, len(segments)
            )
            counts = counts.repartition(n_partitions, "segment", "column_name")
        return (
            counts.filter("value IS NOT NULL OR category IS NOT NULL")
            .groupBy("segment", "column_name", "value", "category")
            .agg(F.sum("n").alias("n"), F.sum("n_delayed").alias("n_delayed"))
        )

    def binned(self, max_bins: int | None) -> "TrainingRows":
        """Bin numeric features with more than ``max_bins`` distinct values into at most that many bins.

        Returns a copy that shares the cached rows. Each subset uses the exact quantiles of its own rows as bin edges,
        so validation rows never leak into a training fold. Pass None to disable binning.
        """
        if max_bins is not None and max_bins < 2:
            raise ValueError(f"max_bins must be at least 2, got {max_bins}")
        unbinned = replace(self, bin_edges={})
        high_cardinality_keys = {
            key for key, count in self.n_values.items() if max_bins and count > max_bins
        }
        if not high_cardinality_keys:
            return unbinned
        segments = [self.segment(subset) for subset in range(len(self.class_counts))]
        counts = unbinned.histogram(
            segments, sorted({column for _, column in high_cardinality_keys})
        )
        cumulative = with_preceding_aggregates(
            counts,
            ["segment", "column_name"],
            ["value"],
            ["n"],
            large_groups=self.is_large,
        )
        is_bin_edge = (
            f"(n_before + n) * {max_bins} div total > n_before * {max_bins} div total"
        )
        quantiles = cumulative.withColumn(
            "total", item_at(list(map(sum, self.class_counts)), "bigint", "segment")
        )
        edges = defaultdict(dict)
        for subset, column, values in (
            quantiles.filter(is_bin_edge)
            .groupBy("segment", "column_name")
            .agg(F.collect_list("value"))
            .collect()
        ):
            if (subset, column) in high_cardinality_keys:
                edges[_subset_condition(subset)][column] = [
                    *sorted(values)[:-1],
                    math.inf,
                ]
        return replace(self, bin_edges=dict(edges))

    def vocabulary(self, subset: int) -> Vocabulary:
        """Build the vocabulary of categorical values for one subset."""
        counts = self.histogram([self.segment(subset)], self.features.categories)
        return Vocabulary.from_counts(counts, self.features.categories)


@contextmanager
def packed(
    rows: DataFrame,
    features: FeatureSet,
    subsets: Sequence[Column] | None = None,
    max_bins: int | None = MAX_BINS,
) -> Iterator[TrainingRows]:
    """Pack ``rows`` into blocks and cache them for the duration of the context.

    Every row must have a ``label`` of 0.0 or 1.0 and no missing numeric features. ``subsets`` are row predicates;
    the default is a single subset of all rows. For ``max_bins`` see :meth:`TrainingRows.binned`.
    """
    subsets = subsets or [F.lit(True)]
    conditions = [_subset_condition(subset) for subset in range(len(subsets))]
    training_df = rows.select(
        *[F.col(column).cast("string") for column in features.categories],
        *[F.col(column).cast("double") for column in (*features.numbers, "label")],
        *[
            F.when(subset, 1).otherwise(0).alias(condition.column)
            for subset, condition in zip(subsets, conditions)
        ],
    )
    pack_batches = partial(blocks.pack, max_bytes=BLOCK_BYTES)
    with limit_arrow_batch_size(rows.sparkSession), cached(
        training_df.mapInArrow(pack_batches, blocks.BLOCK_SCHEMA)
    ) as blocks_df:
        column_stats = (
            _count(
                blocks_df,
                [(condition,) for condition in conditions],
                features.columns,
                {},
            )
            .groupBy("segment", "column_name")
            .agg(
                F.expr("struct(sum(n - n_delayed), sum(n_delayed)) AS class_counts"),
                F.count("*").alias("n_counts"),
                estimate_distinct("value").alias("n_values"),
            )
            .collect()
        )
        class_counts = {row.segment: tuple(row.class_counts) for row in column_stats}
        yield TrainingRows(
            features,
            coalesce_partitions(blocks_df),
            class_counts=[
                class_counts.get(subset, (0, 0)) for subset in range(len(subsets))
            ],
            n_values={
                (row.segment, row.column_name): row.n_values for row in column_stats
            },
            bin_edges={},
            is_large=any(row.n_counts > MAX_COUNTS_PER_TASK for row in column_stats),
        ).binned(max_bins)


def _subset_condition(subset: int, inside: bool = True) -> Condition:
    return Condition(f"_in_subset_{subset}", None, 0, at_most=not inside)


def _count(
    blocks_df: DataFrame,
    segments: Sequence[Segment],
    columns: Sequence[str],
    bin_edges: Mapping,
) -> DataFrame:
    count_values = partial(
        blocks.count, segments=segments, columns=columns, bin_edges=bin_edges
    )
    return blocks_df.mapInArrow(count_values, blocks.COUNT_SCHEMA)
