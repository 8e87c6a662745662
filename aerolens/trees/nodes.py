"""Decision tree representations: in-memory linked nodes and node tables.

A node table has one row per node and may hold multiple trees. The root has ``node_no`` 0. A row goes to
``left_child`` if its value of ``feature`` is at most ``threshold``. For leaves, both children are -1.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.runtime.sizing import collect_if_small, create_local_dataframe

NODE_SCHEMA = (
    "model_id bigint, node_no bigint, left_child bigint, right_child bigint, feature string, "
    "threshold double, prediction double, n_on_time bigint, n_delayed bigint"
)
NO_CHILD = -1
INDICATOR_THRESHOLD = 0.5

# Maximum number of nodes to collect to the driver and compile into a query plan.
MAX_COMPILED_NODES = 8192


class Step(NamedTuple):
    """An edge from parent to child: the parent's split and the ``side`` taken, ``L`` or ``R``."""

    side: str
    feature: str
    threshold: float


@dataclass(eq=False)
class Node:
    """A tree node with the class counts of its training rows. A tree is represented by its root node."""

    number: int
    n_on_time: int
    n_delayed: int
    prediction: float
    feature: str = ""
    threshold: float = 0.0
    children: tuple[Node, ...] = ()

    @classmethod
    def leaf(cls, n_on_time: int, n_delayed: int) -> Node:
        """Create a leaf that predicts the majority class, or the on-time class on a tie."""
        return cls(0, n_on_time, n_delayed, float(n_delayed > n_on_time))

    @property
    def n_rows(self) -> int:
        return self.n_on_time + self.n_delayed

    @property
    def p_delayed(self) -> float:
        return self.n_delayed / self.n_rows if self.n_rows else 0.0

    @property
    def gini(self) -> float:
        return (
            2 * self.n_on_time * self.n_delayed / self.n_rows**2 if self.n_rows else 0.0
        )

    @property
    def depth(self) -> int:
        return max(len(steps) for steps, _ in self.walk())

    def split(
        self, feature: str, threshold: float, n_left: int, n_left_delayed: int
    ) -> None:
        """Split this leaf in place, assigning ``n_left`` rows to the left child and the rest to the right."""
        left = Node.leaf(n_left - n_left_delayed, n_left_delayed)
        right = Node.leaf(
            self.n_on_time - left.n_on_time, self.n_delayed - left.n_delayed
        )
        self.feature, self.threshold, self.children = feature, threshold, (left, right)

    def walk(self) -> Iterator[tuple[tuple[Step, ...], Node]]:
        """Traverse this subtree in preorder, yielding each node with the steps that lead to it."""
        stack = [((), self)]
        while stack:
            steps, node = stack.pop()
            yield steps, node
            for side, child in zip("RL", reversed(node.children)):
                stack.append(
                    ((*steps, Step(side, node.feature, node.threshold)), child)
                )

    def nodes(self) -> list[Node]:
        """Return this node and its descendants in preorder."""
        return [node for _, node in self.walk()]

    def by_path(self) -> dict[str, Node]:
        """Return this node and its descendants keyed by path, such as ``LRL``."""
        return {
            "".join(step.side for step in steps): node for steps, node in self.walk()
        }

    def cut_at(self, depth: int) -> Node:
        """Return a copy truncated to ``depth``, equivalent to training with that maximum depth."""
        if depth == 0:
            return self._as_leaf(self.prediction)
        return replace(
            self, children=tuple(child.cut_at(depth - 1) for child in self.children)
        ).renumbered()

    def pruned(self) -> Node:
        """Return a copy with each subtree that predicts only one class collapsed to a leaf. Predictions are unchanged."""
        predictions = {node.prediction for node in self.nodes() if not node.children}
        if len(predictions) == 1:
            return self._as_leaf(predictions.pop())
        return replace(
            self, children=tuple(child.pruned() for child in self.children)
        ).renumbered()

    def renumbered(self) -> Node:
        """Renumber the nodes in place, in preorder starting from 0, and return the tree."""
        for number, node in enumerate(self.nodes()):
            node.number = number
        return self

    def _as_leaf(self, prediction: float) -> Node:
        return Node(0, self.n_on_time, self.n_delayed, prediction)


def build_node_table(spark: SparkSession, trees: Mapping[int, Node]) -> DataFrame:
    """Build a node table from trees keyed by ``model_id``."""
    rows = []
    for model_id, tree in trees.items():
        for node in tree.nodes():
            children = [child.number for child in node.children] or [NO_CHILD, NO_CHILD]
            counts = node.n_on_time, node.n_delayed
            rows.append(
                (
                    model_id,
                    node.number,
                    *children,
                    node.feature,
                    node.threshold,
                    node.prediction,
                    *counts,
                )
            )
    return create_local_dataframe(spark, rows, NODE_SCHEMA)


def load_if_small(nodes: DataFrame) -> dict[int, Node] | None:
    """Collect a node table into trees keyed by ``model_id``, or return None if it is too large to compile."""
    rows = collect_if_small(nodes, MAX_COMPILED_NODES)
    if rows is None:
        return None
    nodes_by_key = {
        (row.model_id, row.node_no): Node(
            row.node_no,
            row.n_on_time,
            row.n_delayed,
            row.prediction,
            row.feature,
            row.threshold,
        )
        for row in rows
    }
    for row in rows:
        if row.left_child != NO_CHILD:
            children = (
                nodes_by_key[row.model_id, row.left_child],
                nodes_by_key[row.model_id, row.right_child],
            )
            nodes_by_key[row.model_id, row.node_no].children = children
    return {
        model_id: nodes_by_key[model_id, 0]
        for model_id in sorted({row.model_id for row in rows})
    }


def get_latest_model(nodes: DataFrame) -> DataFrame:
    """Return the nodes of the tree with the highest ``model_id``."""
    return nodes.filter(F.col("model_id") == nodes.agg(F.max("model_id")).scalar())


def is_leaf() -> Column:
    """Return a predicate that matches the leaf rows of a node table."""
    return F.col("left_child") == NO_CHILD


def delayed_fraction() -> Column:
    """Return the fraction of a node's training rows that were delayed, or 0 for a tree trained on empty input."""
    return F.expr("coalesce(try_divide(n_delayed, n_on_time + n_delayed), 0D)")
