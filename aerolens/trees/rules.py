"""Score rows from a rule table, without the model that produced the rules.

Tables within the size limit are compiled into the query. Larger ones are evaluated with one join per condition.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.functions.sql_text import sql_double_literal, sql_name, sql_string_literal
from aerolens.operators.features import FeatureSet
from aerolens.operators.joins import lookup_join
from aerolens.operators.merging import union_strict
from aerolens.runtime.scratch import materialized, scratch_tables
from aerolens.runtime.sizing import collect_if_small, create_local_dataframe
from aerolens.trees.nodes import Step

MAX_COMPILED_RULES = 1024
_RULES_PER_STAGE = 12


def apply_rules(df: DataFrame, features: FeatureSet, rules: DataFrame) -> DataFrame:
    """Add the matching ``rule`` and its ``rule_prediction`` to each row.

    ``rules`` is the output of :func:`aerolens.trees.describing.extract_leaf_rules`, or any subset of it. Both
    columns are null for rows that match no rule or are missing a numeric feature. If several rules match, the
    first in lexicographic order is used.
    """
    local_rules = collect_if_small(
        rules.select("rule", "prediction", "steps"), MAX_COMPILED_RULES
    )
    if local_rules is None:
        return _apply_by_joins(df, features, rules)
    local_rules.sort()
    when_clauses = []
    for rule_no, rule in enumerate(local_rules):
        conditions = " AND ".join(
            _condition_sql(features, Step(*step)) for step in rule.steps
        )
        when_clauses.append(f"WHEN {conditions or 'TRUE'} THEN {rule_no}")

    matched_df = df.withColumn("_rule_no", F.when(~features.has_numbers(), -1))
    # Generator expressions put each stage in its own codegen method, small enough for the JVM to JIT-compile.
    for start in range(0, len(when_clauses), _RULES_PER_STAGE):
        stage_sql = " ".join(when_clauses[start : start + _RULES_PER_STAGE])
        matched_df = matched_df.withColumn(
            "_rule_no",
            F.expr(f"explode(array(coalesce(_rule_no, CASE {stage_sql} END)))"),
        )
    rule_lookup = create_local_dataframe(
        df.sparkSession,
        [
            (rule_no, rule.rule, rule.prediction)
            for rule_no, rule in enumerate(local_rules)
        ],
        "_rule_no int, rule string, rule_prediction double",
    )
    return matched_df.join(F.broadcast(rule_lookup), "_rule_no", "left").drop(
        "_rule_no"
    )


def _apply_by_joins(df: DataFrame, features: FeatureSet, rules: DataFrame) -> DataFrame:
    """Match rules by joining on shared prefixes, testing each row only on conditions that extend its matched prefix."""

    def hash_prefix(length: str) -> Column:
        return F.expr(f"md5(to_json(slice(steps, 1, {length})))")

    step = F.col("_step")
    matches_step = (features.value_of(step["feature"]) <= step["threshold"]) == (
        step["side"] == "L"
    )
    df = materialized(df.withColumn("_row", F.monotonically_increasing_id()))
    with scratch_tables(df.sparkSession) as checkpoint:
        edges = rules.select("steps", F.posexplode("steps").alias("at", "_step"))
        edges = checkpoint(
            edges.select(
                hash_prefix("at").alias("_prefix"),
                "_step",
                hash_prefix("at + 1").alias("_next"),
            ).distinct()
        )
        levels = [
            df.filter(features.has_numbers()).withColumn("_prefix", F.md5(F.lit("[]")))
        ]
        while not levels[-1].isEmpty():
            step_matches = lookup_join(levels[-1], edges, ["_prefix"]).filter(
                matches_step
            )
            levels.append(
                checkpoint(
                    step_matches.select(
                        "_row", *features.columns, F.col("_next").alias("_prefix")
                    )
                )
            )
        outcome = F.struct("rule", F.col("prediction").alias("rule_prediction")).alias(
            "_outcome"
        )
        rule_lookup = rules.select(hash_prefix("size(steps)").alias("_prefix"), outcome)
        matched_df = lookup_join(
            union_strict(*[level.select("_row", "_prefix") for level in levels]),
            rule_lookup,
            ["_prefix"],
        )
        first_matches = materialized(
            matched_df.groupBy("_row")
            .agg(F.min("_outcome").alias("_outcome"))
            .select("_row", "_outcome.*")
        )
    return df.join(first_matches, "_row", "left").drop("_row")


def _condition_sql(features: FeatureSet, step: Step) -> str:
    """Return the SQL predicate for the condition in ``step``."""
    column, category = features.resolve(step.feature)
    value = (
        sql_name(column)
        if category is None
        else f"int(string({sql_name(column)}) <=> {sql_string_literal(category)})"
    )
    return f"{value} {'<=' if step.side == 'L' else '>'} {sql_double_literal(step.threshold)}"
