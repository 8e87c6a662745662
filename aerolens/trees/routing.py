"""Route rows through in-memory trees without a shuffle.

Nodes are encoded as literal arrays, and each level applies the same small expression to look up a row's current
node and advance to a child. The generated code therefore depends only on tree depth, not on node count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.functions.columns import explode_rows, prevent_pushdown, item_at
from aerolens.operators.features import FeatureSet
from aerolens.trees.nodes import Node

# Column holding a row's current node, as an index into the result of :func:`flatten_trees`.
POSITION = "_position"

# A generator expression starts a new codegen method. With many more levels, a method is too large to JIT-compile.
_LEVELS_PER_METHOD = 3


def flatten_trees(trees: Sequence[Node]) -> list[Node]:
    """Concatenate the nodes of all trees in preorder, so a left child directly follows its parent."""
    return [node for tree in trees for node in tree.nodes()]


def route_to_leaves(
    df: DataFrame, features: FeatureSet, trees: Sequence[Node]
) -> DataFrame:
    """Return each row once per tree, with the ``POSITION`` of the leaf it reaches.

    The result is undefined for rows missing a numeric feature.
    """
    nodes = flatten_trees(trees)
    feature_arrays = {
        "_categories": F.array(
            *[F.col(column).cast("string") for column in features.categories]
        ),
        "_numbers": F.array(
            *[F.col(column).cast("double") for column in features.numbers]
        ),
    }
    root_positions = F.lit([nodes.index(tree) for tree in trees])
    routed_df = df.select("*", explode_rows([feature_arrays])).withColumn(
        POSITION, F.explode(root_positions)
    )
    next_position = _next_position(features, nodes)
    for level in range(1, max(tree.depth for tree in trees) + 1):
        routed_df = routed_df.withColumn(
            POSITION,
            (
                next_position
                if level % _LEVELS_PER_METHOD
                else prevent_pushdown(next_position)
            ),
        )
    return routed_df.select(
        *df.columns, prevent_pushdown(F.col(POSITION)).alias(POSITION)
    )


def _next_position(features: FeatureSet, nodes: Sequence[Node]) -> Column:
    """Return the position of the child a row is routed to, or its current position if it is at a leaf."""
    positions = {node: position for position, node in enumerate(nodes)}
    input_indices = []
    categories = []
    right_children = []
    for node in nodes:
        column, category = (
            features.resolve(node.feature) if node.children else (None, None)
        )
        columns = features.numbers if category is None else features.categories
        input_indices.append(columns.index(column) if node.children else None)
        categories.append(category)
        right_children.append(positions[node.children[1]] if node.children else None)

    current_pos = F.col(POSITION)
    input_index = item_at(input_indices, "int", current_pos)
    category = item_at(categories, "string", current_pos)
    indicator = F.get("_categories", input_index).eqNullSafe(category).cast("double")
    value = F.when(category.isNull(), F.get("_numbers", input_index)).otherwise(
        indicator
    )
    threshold = item_at([node.threshold for node in nodes], "double", current_pos)
    right_child = item_at(right_children, "int", current_pos)
    return (
        F.when(right_child.isNull(), current_pos)
        .when(value > threshold, right_child)
        .otherwise(current_pos + 1)
    )
