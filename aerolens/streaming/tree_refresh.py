"""Score incoming flights with a delay prediction tree that is retrained as labeled data arrives.

Each batch is scored before it is used for training, which prevents label leakage. Its predictions and the
model for the next batch are committed together, so a restarted job resumes exactly where it
stopped.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerolens.flights.labels import delay_label, get_usable_flights
from aerolens.flights.rebalancing import KEEP_RATE, rebalance_by_id
from aerolens.flights.records import FEATURES, FLIGHT_COLUMNS, FLIGHT_SCHEMA, HOLDOUT
from aerolens.runtime.scratch import scratch_path
from aerolens.sources.flight_json import is_record, parse_flight_lines
from aerolens.sources.lines import LINE_POSITION, numbered, stream_lines
from aerolens.sources.tables import read_table
from aerolens.streaming.batches import BatchFolders, PendingBatch
from aerolens.streaming.replay import replay_lines
from aerolens.trees.growth import DEFAULT_DEPTH, grow_tree
from aerolens.trees.nodes import NODE_SCHEMA, build_node_table
from aerolens.trees.scoring import score_stored
from aerolens.trees.training_rows import MAX_BINS

_SCORED_SCHEMA = (
    f"file_name string, line_no bigint, data_set string, {FLIGHT_SCHEMA}, "
    "leaf_no bigint, prediction double, p_delayed double, model_id bigint"
)


@dataclass(frozen=True)
class RefreshPolicy:
    """Retrain on the last ``window`` batches once ``min_new_flights`` new usable flights have arrived.

    The remaining settings are passed to ``rebalance_by_id`` and ``grow_tree``.
    """

    min_new_flights: int = 100
    window: int = 30
    keep_rate: float = KEEP_RATE
    max_depth: int = DEFAULT_DEPTH
    max_bins: int | None = MAX_BINS


def start_tree_refresh(
    lines: DataFrame,
    output: str,
    policy: RefreshPolicy | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Score every JSON flight in ``lines`` and retrain according to ``policy``. Training excludes holdout lines.

    A flight's ``model_id`` is the ID of the batch after which its tree was trained. Both ``model_id`` and the
    scores are null until the first tree is available.
    """
    process_batch = partial(_score_and_learn, policy=policy or RefreshPolicy())
    return BatchFolders(lines.sparkSession, output).follow(
        lines, process_batch, interval
    )


def read_scored_flights(spark: SparkSession, output: str) -> DataFrame:
    """Read all flights processed so far, with the scores assigned at ingestion."""
    return BatchFolders(spark, output).read("flights", _SCORED_SCHEMA)


def read_refreshed_trees(spark: SparkSession, output: str) -> DataFrame:
    """Read the node table of all trees trained by the job."""
    return BatchFolders(spark, output).read("tree", NODE_SCHEMA).distinct()


def stream_tree_refresh(
    spark: SparkSession, data_dir: str, n_batches: int = 3
) -> DataFrame:
    """Replay the archived flights and return each with the prediction of the tree active when it was ingested.

    The first batch is just large enough to train a tree, so the number of unscored cold-start flights is independent
    of table size. Batches then grow to about ``1 / n_batches`` of the table, or to the batch size limit.
    """
    folder = scratch_path(spark, "refresh")
    inbox = f"{folder}/inbox.parquet"
    output = f"{folder}/output"
    lines = read_table(spark, data_dir, "flight_lines")
    policy = RefreshPolicy()
    for _ in replay_lines(
        lines, inbox, n_batches, first_wave=policy.min_new_flights * 3 // 2
    ):
        start_tree_refresh(
            stream_lines(spark, inbox), output, policy
        ).awaitTermination()
    return read_scored_flights(spark, output).select(
        *LINE_POSITION,
        "data_set",
        "_id",
        delay_label().alias("label"),
        "model_id",
        "prediction",
        "p_delayed",
    )


def _score_and_learn(
    arrived: DataFrame, batch: PendingBatch, policy: RefreshPolicy
) -> None:
    active_model = batch.earlier("tree", NODE_SCHEMA, n_batches=1)
    (model_id,) = active_model.select("model_id").first() or [None]
    with numbered(arrived) as lines:
        flights = (
            parse_flight_lines(lines)
            .filter(is_record())
            .select(*LINE_POSITION, "data_set", *FLIGHT_COLUMNS)
        )
        scored_df = score_stored(flights, FEATURES, active_model)
        scored_df = batch.write(
            "flights", scored_df.withColumn("model_id", F.lit(model_id).cast("bigint"))
        )

    def get_training_flights(n_batches: int) -> DataFrame:
        recent_df = scored_df.unionByName(
            batch.earlier("flights", _SCORED_SCHEMA, n_batches - 1)
        )
        return get_usable_flights(
            recent_df.filter(~F.col("data_set").eqNullSafe(HOLDOUT))
        )

    n_new_batches = (
        policy.window
        if model_id is None
        else min(policy.window, batch.batch_id - model_id)
    )
    if get_training_flights(n_new_batches).count() >= policy.min_new_flights:
        train_df = rebalance_by_id(
            get_training_flights(policy.window), policy.keep_rate
        )
        tree = grow_tree(train_df, FEATURES, policy.max_depth, policy.max_bins)
        active_model = build_node_table(
            train_df.sparkSession, {batch.batch_id: tree}
        ).coalesce(1)
    batch.write("tree", active_model)
