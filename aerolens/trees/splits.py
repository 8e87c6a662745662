"""Find the best splits by Gini impurity.

Cumulative sums over the class count histogram evaluate every threshold of every node at once. Each categorical
column is aggregated as a single column regardless of its cardinality, so no one-hot vectors are built.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from aerolens.functions.columns import item_at
from aerolens.functions.sql_text import sql_double_literal
from aerolens.operators.features import indicator_name
from aerolens.operators.ranking import with_preceding_aggregates
from aerolens.trees.blocks import Segment
from aerolens.trees.nodes import INDICATOR_THRESHOLD, Node
from aerolens.trees.training_rows import TrainingRows

# Impurities within this tolerance are treated as equal, so floating-point error never decides a split.
TOLERANCE = 1e-12

# Key for a range of candidate splits that are processed in the same task.
_RANGE = ("segment", "column_name", "range_no")


def best_splits(
    training: TrainingRows, nodes: Mapping[Node, Segment]
) -> dict[Node, Row]:
    """Return the best split for each node whose impurity can be reduced.

    Ties are broken by feature name, then by lowest threshold. Each split has a ``feature``, a ``threshold``, and
    the left child's total and delayed row counts, ``n_left`` and ``n_left_delayed``.
    """
    # Collect only one row per distinct floating-point impurity within the tolerance of a range's minimum.
    top_candidates = (
        _filter_near_min_impurity(_build_candidate_splits(training, nodes), _RANGE)
        .groupBy("segment", "column_name", "impurity")
        .agg(F.expr("min(struct(feature, threshold, n_left, n_left_delayed)) AS split"))
        .collect()
    )
    candidates_by_node = defaultdict(list)
    ordered_nodes = list(nodes)
    for row in top_candidates:
        candidates_by_node[ordered_nodes[row.segment]].append(row)
    split_by_node = {}
    for node, rows in candidates_by_node.items():
        min_impurity = min(row.impurity for row in rows)
        if node.gini - min_impurity > TOLERANCE:
            split_by_node[node] = min(
                row.split for row in rows if row.impurity <= min_impurity + TOLERANCE
            )
    return split_by_node


def find_best_split_per_feature(
    training: TrainingRows, node: Node, segment: Segment
) -> DataFrame:
    """Return the best split of ``node`` for each feature, breaking ties by lowest threshold."""
    feature_keys = ("segment", "column_name", "feature")
    top_candidates = _filter_near_min_impurity(
        _build_candidate_splits(training, {node: segment}), (*_RANGE, "feature")
    )
    return (
        _filter_near_min_impurity(top_candidates, feature_keys)
        .groupBy(*feature_keys)
        .agg(
            F.expr(
                "min(struct(threshold, impurity, n_left, n_node - n_left AS n_right)) AS best"
            )
        )
        .select("feature", "best.*")
    )


def weighted_gini_sql(n_rows: str, n_delayed: str) -> str:
    """Return SQL for Gini impurity multiplied by row count. Both arguments are SQL expressions."""
    return (
        f"(2D * ({n_delayed}) * (({n_rows}) - ({n_delayed})) / greatest({n_rows}, 1))"
    )


def _build_candidate_splits(
    training: TrainingRows, nodes: Mapping[Node, Segment]
) -> DataFrame:
    """Return all candidate binary splits of ``nodes``, with the resulting row-weighted Gini ``impurity``.

    A numeric candidate sends lower values left, and a categorical candidate sends all rows outside its category
    left. If no rows go left, the split is invalid and its impurity is null.
    """
    cumulative_df = with_preceding_aggregates(
        training.histogram(list(nodes.values()), training.features.columns),
        group=["segment", "column_name"],
        order=["value", "category"],
        sums=["n", "n_delayed"],
        maxima=["value"],
        large_groups=training.is_large,
    )
    node_counts = item_at(
        [(node.n_rows, node.n_delayed) for node in nodes], "array<bigint>", "segment"
    )
    binned_cols = [
        list(training.bin_edges.get(subset, ())) for subset, *_ in nodes.values()
    ]
    is_binned = F.array_contains(
        item_at(binned_cols, "array<string>", "segment"), F.col("column_name")
    )
    feature = F.coalesce(indicator_name("column_name", "category"), "column_name")
    left_cost = weighted_gini_sql("n_left", "n_left_delayed")
    right_cost = weighted_gini_sql("n_node - n_left", "n_node_delayed - n_left_delayed")
    return cumulative_df.withColumns(
        {"feature": feature, "own_counts": node_counts, "is_binned": is_binned}
    ).selectExpr(
        *_RANGE,
        "feature",
        f"{_threshold_sql()} AS threshold",
        "own_counts[0] AS n_node",
        "own_counts[1] AS n_node_delayed",
        "IF(category IS NULL, n_before, n_node - n) AS n_left",
        "IF(category IS NULL, n_delayed_before, n_node_delayed - n_delayed) AS n_left_delayed",
        f"IF(n_left > 0, ({left_cost} + {right_cost}) / n_node, NULL) AS impurity",
    )


def _threshold_sql() -> str:
    """Return SQL for a threshold that separates ``value`` from ``value_before``.

    Uses the midpoint, falling back to ``value_before`` if the values are bin edges or if the midpoint overflows
    or rounds up to ``value``.
    """
    midpoint = "(value_before + value) / 2"
    return f"""
        CASE WHEN category IS NOT NULL THEN {sql_double_literal(INDICATOR_THRESHOLD)}
             WHEN is_binned THEN value_before
             WHEN value_before <= {midpoint} AND {midpoint} < value THEN {midpoint}
             ELSE value_before
        END"""


def _filter_near_min_impurity(
    candidates: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    min_impurity = F.min("impurity").over(Window.partitionBy(*group_cols))
    return candidates.withColumn("lowest", min_impurity).filter(
        f"impurity <= lowest + {sql_double_literal(TOLERANCE)}"
    )
