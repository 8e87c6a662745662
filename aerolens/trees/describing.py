"""Export the trees in a node table as rules, If/Else text, nested JSON and feature importances."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolens.functions.columns import explode_rows
from aerolens.functions.numbers import format_one_decimal
from aerolens.runtime.scratch import checkpoint_dataframe
from aerolens.runtime.session import run_concurrently
from aerolens.runtime.sizing import create_local_dataframe
from aerolens.trees.nodes import Node, delayed_fraction, is_leaf
from aerolens.trees.splits import weighted_gini_sql

_STEPS_TYPE = "array<struct<side: string, feature: string, threshold: double>>"
_PATH_SCHEMA = (
    "model_id bigint, node_no bigint, is_leaf boolean, prediction double, n_on_time bigint, n_delayed bigint, "
    f"steps {_STEPS_TYPE}"
)
_HOPS_PER_PASS = 3


def trace_paths(nodes: DataFrame) -> DataFrame:
    """Return each node's decision path as ``steps``: the splits from the root, with the side taken at each.

    Uses pointer jumping: each path starts as the edge from the node's parent, and the path of its highest known
    ancestor is prepended repeatedly. Each pass quadruples the path length.
    """
    edges = nodes.filter(~is_leaf()).selectExpr(
        "model_id",
        "stack(2, left_child, 'L', right_child, 'R') AS (child, side)",
        "node_no AS ancestor",
        "feature",
        "threshold",
    )
    paths = edges.selectExpr(
        "model_id",
        "child",
        "ancestor",
        "array(struct(side, feature, threshold)) AS steps",
    )
    n_incomplete = None
    while n_incomplete != 0:
        ancestor_paths = paths.selectExpr(
            "model_id",
            "child AS ancestor",
            "ancestor AS next_ancestor",
            "steps AS steps_above",
        )
        for _ in range(_HOPS_PER_PASS):
            paths = paths.join(
                ancestor_paths, ["model_id", "ancestor"], "left"
            ).selectExpr(
                "model_id",
                "child",
                "coalesce(next_ancestor, ancestor) AS ancestor",
                "IF(steps_above IS NULL, steps, concat(steps_above, steps)) AS steps",
            )
        paths = checkpoint_dataframe(paths)
        prev_n_incomplete = n_incomplete
        n_incomplete = paths.filter("ancestor != 0").count()
        if n_incomplete == prev_n_incomplete:
            raise ValueError(f"{n_incomplete} nodes are not connected to a root")
    return nodes.join(
        paths.withColumnRenamed("child", "node_no"), ["model_id", "node_no"], "left"
    ).select(
        "model_id",
        "node_no",
        is_leaf().alias("is_leaf"),
        "prediction",
        "n_on_time",
        "n_delayed",
        F.expr(f"coalesce(steps, CAST(array() AS {_STEPS_TYPE})) AS steps"),
    )


def trace_local_paths(spark: SparkSession, tree: Node) -> DataFrame:
    """Return the same output as :func:`trace_paths` for an in-memory tree, with ``model_id`` 0."""
    rows = [
        (
            0,
            node.number,
            not node.children,
            node.prediction,
            node.n_on_time,
            node.n_delayed,
            steps,
        )
        for steps, node in tree.walk()
    ]
    return create_local_dataframe(spark, rows, _PATH_SCHEMA)


def extract_leaf_rules(paths: DataFrame, exact: bool = True) -> DataFrame:
    """Return one rule per leaf, with its root-to-leaf conditions as ``rule`` text and as the ``steps`` array.

    With ``exact``, thresholds keep full precision so that the text matches the tree's behavior. Otherwise they
    are rounded to one decimal place. The same applies to the other output formats.
    """
    return paths.filter("is_leaf").select(
        "model_id",
        F.col("node_no").alias("leaf_no"),
        F.array_join(
            F.transform("steps", lambda step: _format_condition(step, exact)), " AND "
        ).alias("rule"),
        F.size("steps").alias("n_conditions"),
        "prediction",
        F.expr("n_on_time + n_delayed AS n_rows"),
        delayed_fraction().alias("p_delayed"),
        "steps",
    )


def render_text(paths: DataFrame, exact: bool = True) -> DataFrame:
    """Render the trees as indented If/Else text, with columns ``model_id``, ``line_no`` and ``line_text``."""
    depth, last_step = F.size("steps"), _last_step()
    keyword = F.when(last_step["side"] == "L", "If").otherwise("Else")
    branch_text = F.concat(
        F.repeat(F.lit(" "), depth + 1),
        keyword,
        F.lit(" ("),
        _format_condition(last_step, exact),
        F.lit(")"),
    )
    leaf_text = F.concat(F.repeat(F.lit(" "), depth + 2), _format_prediction())
    return _pieces(
        paths, opening=branch_text, leaf=leaf_text, closing=F.lit(None)
    ).select(
        "model_id",
        F.row_number()
        .over(Window.partitionBy("model_id").orderBy("position"))
        .alias("line_no"),
        F.col("text").alias("line_text"),
    )


def render_json(paths: DataFrame, exact: bool = True) -> DataFrame:
    """Render each tree as a ``tree_json`` document in the nested ``name``/``children`` format used by tree viewers."""

    def to_json_node(name: Column) -> Column:
        return F.to_json(F.struct(name.alias("name")))

    def open_json_node(name: Column) -> Column:
        return F.regexp_replace(to_json_node(name), r"\}\z", ',"children":[')

    last_step = _last_step()
    separator = F.when(last_step["side"] == "R", ",").otherwise("")
    branch_json = F.concat(
        separator,
        open_json_node(F.translate(_format_condition(last_step, exact), "()", "")),
    )
    fragments = _pieces(
        paths,
        opening=branch_json,
        leaf=to_json_node(_format_prediction()),
        closing=F.lit("]}"),
    )
    # For each tree, collect_list only buffers the text that makes up its output row.
    body = F.array_join(
        F.sort_array(F.collect_list(F.struct("position", "text")))["text"], ""
    )
    return fragments.groupBy("model_id").agg(
        F.concat(open_json_node(F.lit("Root")), body, F.lit("]}")).alias("tree_json")
    )


def write_descriptions(paths: DataFrame, output_dir: str) -> None:
    """Write one tree from :func:`trace_local_paths` as text to ``output_dir/tree_text`` and ``output_dir/tree_json``."""
    paths = paths.coalesce(1)
    run_concurrently(
        paths.sparkSession,
        lambda: render_text(paths)
        .sortWithinPartitions("line_no")
        .select("line_text")
        .write.text(f"{output_dir}/tree_text"),
        lambda: render_json(paths)
        .select("tree_json")
        .write.text(f"{output_dir}/tree_json"),
    )


def compute_feature_importance(nodes: DataFrame) -> DataFrame:
    """Compute ``n_splits`` and ``importance`` (share of total impurity decrease) per tree and split feature."""
    costs = nodes.withColumn(
        "cost", F.expr(weighted_gini_sql("n_on_time + n_delayed", "n_delayed"))
    )
    splits = costs.filter(~is_leaf())
    for side in ("left", "right"):
        child_costs = costs.selectExpr(
            "model_id", f"node_no AS {side}_child", f"cost AS {side}_cost"
        )
        splits = splits.join(child_costs, ["model_id", f"{side}_child"])
    return (
        splits.groupBy("model_id", "feature")
        .agg(
            F.count("*").alias("n_splits"),
            F.expr("sum(cost - left_cost - right_cost) AS decrease"),
        )
        .selectExpr(
            "model_id",
            "feature",
            "n_splits",
            "try_divide(decrease, sum(decrease) OVER (PARTITION BY model_id)) AS importance",
        )
    )


def _pieces(
    paths: DataFrame, opening: Column, leaf: Column, closing: Column
) -> DataFrame:
    """Return the opening, leaf and closing text fragments of each subtree, with ``position`` as the sort key."""
    has_parent = F.size("steps") > 0
    # The suffixes sort a node's own text before its descendants (L or R), and its closing text after them.
    text_by_suffix = {
        "0": F.when(has_parent, opening),
        "1": F.when(F.col("is_leaf"), leaf),
        "Z": F.when(has_parent, closing),
    }
    fragments = [
        {
            "position": F.concat(F.array_join("steps.side", ""), F.lit(suffix)),
            "text": text.cast("string"),
        }
        for suffix, text in text_by_suffix.items()
    ]
    return paths.select("model_id", explode_rows(fragments)).filter(F.isnotnull("text"))


def _last_step() -> Column:
    return F.try_element_at("steps", F.lit(-1))


def _format_condition(step: Column, exact: bool) -> Column:
    threshold = (
        step["threshold"].cast("string")
        if exact
        else format_one_decimal(step["threshold"])
    )
    return F.concat(
        step["feature"], F.when(step["side"] == "L", " <= ").otherwise(" > "), threshold
    )


def _format_prediction() -> Column:
    return F.concat(F.lit("Predict: "), format_one_decimal(F.col("prediction")))
