"""Train a decision tree and extract human-readable rules for predicting flight delays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.flights.labels import DELAYED, get_usable_flights
from aerolens.flights.rebalancing import rebalance_at_random
from aerolens.flights.records import FEATURES
from aerolens.flights.settings import StudySettings
from aerolens.runtime.folders import publish, read_parquet_paths
from aerolens.runtime.scratch import scratch_path
from aerolens.runtime.session import run_concurrently
from aerolens.sources.tables import read_typed_flights, table_path
from aerolens.trees.describing import (
    extract_leaf_rules,
    trace_local_paths,
    write_descriptions,
)
from aerolens.trees.scoring import score


def run_delay_rules(
    spark: SparkSession,
    flights: str,
    output: str,
    settings: StudySettings = StudySettings(),
) -> DataFrame:
    """Cross-validate a tree on the rebalanced flights, write its rules to ``output/rules``, and return them.

    ``n_rows`` and ``n_delayed`` are computed over all usable flights matching a rule, so they reflect delay
    rates before rebalancing. The tree is also written to ``output/tree_text`` and ``output/tree_json``.
    """
    with publish(spark, output) as staging_dir:
        df = get_usable_flights(read_typed_flights(spark, flights))
        tree = settings.select_tree(
            rebalance_at_random(df, settings.keep_rate, settings.seed)
        ).model.tree.pruned()
        paths = trace_local_paths(spark, tree)
        coverage = (
            score(df, FEATURES, tree)
            .groupBy("leaf_no")
            .agg(
                F.count("*").alias("n_rows"),
                F.count_if(F.col("label") == DELAYED).alias("n_delayed"),
            )
        )
        rules = (
            extract_leaf_rules(paths)
            .select("leaf_no", "rule", "prediction", "steps")
            .join(coverage, "leaf_no", "left")
            .fillna(0, ["n_rows", "n_delayed"])
        )
        run_concurrently(
            spark,
            lambda: rules.write.parquet(f"{staging_dir}/rules"),
            lambda: write_descriptions(paths, staging_dir),
        )
    return read_parquet_paths(spark, [f"{output}/rules"], rules.schema)


def delay_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay rules learned from the training flights, with coverage counts for each rule."""
    rules = run_delay_rules(
        spark, table_path(data_dir, "flights_train"), scratch_path(spark, "rules")
    )
    return rules.select("rule", "prediction", "n_rows", "n_delayed")
