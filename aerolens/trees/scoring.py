"""Score rows with decision trees.

Node tables within the size limit are compiled into the query. Larger ones are traversed with one join per
level, which is slower but keeps the tree distributed.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.functions.columns import item_at
from aerolens.operators.features import FeatureSet
from aerolens.operators.joins import lookup_join
from aerolens.operators.merging import union_strict
from aerolens.runtime.scratch import materialized
from aerolens.runtime.sizing import create_local_dataframe
from aerolens.trees.nodes import Node, delayed_fraction, is_leaf, load_if_small
from aerolens.trees.routing import POSITION, flatten_trees, route_to_leaves

_SCORE_TYPES = {"leaf_no": "bigint", "prediction": "double", "p_delayed": "double"}
_NODE_KEY = ["model_id", "node_no"]


def score(rows: DataFrame, features: FeatureSet, tree: Node | None) -> DataFrame:
    """Add the ``leaf_no``, ``prediction`` and ``p_delayed`` of the leaf that each row reaches.

    These columns are null for rows missing a numeric feature, and for all rows if ``tree`` is None. Null and
    unseen categories are scored with all their indicators set to 0. Supports streaming DataFrames.
    """
    if tree is None:
        return rows.withColumns(
            {
                name: F.lit(None).cast(data_type)
                for name, data_type in _SCORE_TYPES.items()
            }
        )
    nodes = tree.nodes()
    leaf_position = F.when(features.has_numbers(), F.col(POSITION))
    score_columns = {
        "leaf_no": item_at([node.number for node in nodes], "bigint", leaf_position),
        "prediction": item_at(
            [node.prediction for node in nodes], "double", leaf_position
        ),
        "p_delayed": item_at(
            [node.p_delayed for node in nodes], "double", leaf_position
        ),
    }
    return (
        route_to_leaves(rows, features, [tree])
        .withColumns(score_columns)
        .drop(POSITION)
    )


def score_stored(rows: DataFrame, features: FeatureSet, nodes: DataFrame) -> DataFrame:
    """Score rows as in :func:`score`, using the single tree in the node table ``nodes``."""
    return make_stored_scorer(features, nodes)(rows)


def make_stored_scorer(
    features: FeatureSet, nodes: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable :func:`score_stored` function, e.g. for micro-batches. The tree size is checked only once."""
    trees = load_if_small(nodes)
    if trees is None:
        return partial(_score_by_joins, features=features, nodes=nodes)
    if len(trees) > 1:
        raise ValueError(f"expected the nodes of one tree, got those of {list(trees)}")
    return partial(score, features=features, tree=next(iter(trees.values()), None))


def count_labels_by_leaf(
    rows: DataFrame, features: FeatureSet, nodes: DataFrame
) -> DataFrame:
    """Count labels per leaf for all trees in a node table, in one pass over the rows.

    Returns one row per leaf, including empty leaves: ``model_id``, ``leaf_no``, ``prediction``, ``p_delayed``,
    ``n_positive`` and ``n_negative``. ``rows`` must have no missing numeric features.
    """
    trees = load_if_small(nodes)
    if trees:
        return _count_labels_compiled(rows, features, trees)
    leaf_counts = _join_leaf_counts(
        _select_leaves(nodes),
        _traverse_by_joins(rows, features, nodes, ["label"]),
        _NODE_KEY,
    )
    return leaf_counts.withColumnRenamed("node_no", "leaf_no")


def _score_by_joins(
    rows: DataFrame, features: FeatureSet, nodes: DataFrame
) -> DataFrame:
    routed_df = _traverse_by_joins(
        rows.filter(features.has_numbers()), features, nodes, rows.columns
    )
    scored_df = lookup_join(
        routed_df, _select_leaves(nodes), _NODE_KEY
    ).withColumnRenamed("node_no", "leaf_no")
    return union_strict(
        score(rows.filter(~features.has_numbers()), features, None),
        scored_df.drop("model_id"),
    )


def _select_leaves(nodes: DataFrame) -> DataFrame:
    return nodes.filter(is_leaf()).select(
        *_NODE_KEY, "prediction", delayed_fraction().alias("p_delayed")
    )


def _join_leaf_counts(
    leaves: DataFrame, routed_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    counts = routed_df.groupBy(*join_keys).agg(
        F.expr("bigint(sum(label)) AS n_positive"),
        F.expr("count(*) - bigint(sum(label)) AS n_negative"),
    )
    return leaves.join(counts, join_keys, "left").fillna(
        0, ["n_positive", "n_negative"]
    )


def _count_labels_compiled(
    rows: DataFrame, features: FeatureSet, trees: Mapping[int, Node]
) -> DataFrame:
    model_id_by_node = {
        node: model_id for model_id, tree in trees.items() for node in tree.nodes()
    }
    leaves = [
        (position, model_id_by_node[node], node.number, node.prediction, node.p_delayed)
        for position, node in enumerate(flatten_trees(list(trees.values())))
        if not node.children
    ]
    schema = f"{POSITION} int, model_id bigint, leaf_no bigint, prediction double, p_delayed double"
    routed_df = route_to_leaves(rows, features, list(trees.values()))
    return _join_leaf_counts(
        create_local_dataframe(rows.sparkSession, leaves, schema), routed_df, [POSITION]
    ).drop(POSITION)


def _traverse_by_joins(
    rows: DataFrame, features: FeatureSet, nodes: DataFrame, output_cols: Sequence[str]
) -> DataFrame:
    """Return ``output_cols`` once per row and tree, with ``model_id`` and the ``node_no`` of the leaf reached."""
    required_cols = list(dict.fromkeys([*output_cols, *features.columns]))
    model_ids = nodes.filter("node_no = 0").agg(F.collect_list("model_id")).scalar()
    splits = nodes.select(
        *_NODE_KEY,
        F.struct("left_child", "right_child", "feature", "threshold").alias("_split"),
    )
    goes_left = features.value_of(F.col("_split.feature")) <= F.col("_split.threshold")
    child = F.when(goes_left, F.col("_split.left_child")).otherwise(
        F.col("_split.right_child")
    )

    active_df = rows.select(*required_cols, model_ids.alias("_models")).select(
        *required_cols,
        F.explode("_models").alias("model_id"),
        F.lit(0).cast("bigint").alias("node_no"),
    )
    leaf_dfs = []
    while True:
        level_df = materialized(
            lookup_join(active_df, splits, _NODE_KEY).select(
                *required_cols, *_NODE_KEY, child.alias("_child")
            )
        )
        leaf_dfs.append(level_df.filter("_child < 0").select(*output_cols, *_NODE_KEY))
        active_df = level_df.filter("_child >= 0").select(
            *required_cols, "model_id", F.col("_child").alias("node_no")
        )
        if active_df.isEmpty():
            return union_strict(*leaf_dfs)
