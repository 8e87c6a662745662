"""Top-k ranking and running aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolens.functions.columns import ColumnOrName
from aerolens.operators.joins import lookup_join
from aerolens.runtime.scratch import checkpoint_dataframe

_BUCKETS_PER_RANK = 8


def get_top_k(
    df: DataFrame, order: Sequence[ColumnOrName], k: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows by ``order``, overall or ``per`` group, with a 1-based rank in ``place``.

    Each task keeps only ``k`` rows per group before the shuffle, so large groups do not cause skew.
    """
    if not per:
        df = df.orderBy(*order).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*per).orderBy(*order))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def filter_top_k_candidates(
    df: DataFrame, value_col: str, k: int, per: Sequence[str]
) -> DataFrame:
    """Prefilter to the rows that could be in their group's top ``k`` by ``value_col``, including ties.

    With a few large groups, this avoids a full sort in :func:`get_top_k`. Each group's values are hashed
    into buckets. The bucket maxima come from distinct rows, so at least ``k`` rows are at or above the
    ``k``-th largest maximum, and no row below that threshold can be in the top ``k``.
    """
    maxima_df = df.groupBy(*per, F.pmod(F.hash(value_col), _BUCKETS_PER_RANK * k)).agg(
        F.max(value_col).alias("_cut_off")
    )
    cutoffs_df = (
        get_top_k(maxima_df, [F.desc("_cut_off")], k, per)
        .filter(F.col("place") == k)
        .select(*per, "_cut_off")
    )
    joined_df = lookup_join(df, cutoffs_df, per, "left")
    return joined_df.filter(
        F.isnull("_cut_off") | (F.col(value_col) >= F.col("_cut_off"))
    ).select(*df.columns)


def with_preceding_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    *,
    large_groups: bool,
) -> DataFrame:
    """Add ``NAME_before`` for each column in ``sums`` or ``maxima``, aggregated over the group's preceding rows.

    A regular window processes each group in a single task. With ``large_groups``, the rows are range
    partitioned instead, and each partition starts from the aggregates of the preceding ones. The added
    ``range_no`` column identifies the range so that downstream windows can partition by it.
    """
    agg_funcs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}

    def aggregate_preceding(
        partition_by: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> dict:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        agg_exprs = {
            name: agg_func(name).over(window) for name, agg_func in agg_funcs.items()
        }
        return {
            name: F.coalesce(expr, F.lit(0)) if name in sums else expr
            for name, expr in agg_exprs.items()
        }

    if not large_groups:
        agg_exprs = {
            f"{name}_before": expr
            for name, expr in aggregate_preceding(group, order).items()
        }
        return df.withColumns({**agg_exprs, "range_no": F.lit(0)})

    # Range boundaries are sampled, so checkpoint to give both downstream branches the same partitioning.
    partitioned_df = checkpoint_dataframe(
        df.repartitionByRange(*group, *order).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    range_keys = [*group, "range_no"]
    offsets_df = (
        partitioned_df.groupBy(*range_keys)
        .agg(*[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()])
        .select(
            *range_keys,
            *[
                expr.alias(f"{name}_before")
                for name, expr in aggregate_preceding(group, ["range_no"]).items()
            ],
        )
    )
    combined_exprs = {
        f"{name}_before": (
            expr + F.col(f"{name}_before")
            if name in sums
            else F.greatest(expr, f"{name}_before")
        )
        for name, expr in aggregate_preceding(range_keys, order).items()
    }
    return partitioned_df.join(offsets_df, range_keys).withColumns(combined_exprs)
