"""Class rebalancing for training: keep all delayed flights and downsample on-time flights.

On-time flights are the majority class, so a tree trained on the full dataset rarely predicts a delay.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolens.flights.labels import DELAYED, ON_TIME
from aerolens.functions.columns import ColumnOrName
from aerolens.operators.sampling import (
    hash_stratified_predicate,
    random_stratified_predicate,
    row_position_columns,
)

# Default sampling fraction for on-time flights, and default random seed.
KEEP_RATE = 0.29
SEED = 36


def in_random_sample(
    position_cols: Sequence[ColumnOrName],
    keep_rate: float = KEEP_RATE,
    seed: int = SEED,
) -> Column:
    """Return a stratified sampling predicate that samples each row, identified by ``position_cols``, independently."""
    return random_stratified_predicate(
        "label", {ON_TIME: keep_rate, DELAYED: 1.0}, seed, position_cols
    )


def in_id_hash_sample(keep_rate: float = KEEP_RATE, seed: int | None = None) -> Column:
    """Return a stratified sampling predicate based on the id hash. ``seed`` salts the hash to vary the sample."""
    key = (
        "_id"
        if seed is None
        else F.concat(F.lit(f"{seed}:"), F.coalesce("_id", F.lit("")))
    )
    return hash_stratified_predicate(key, "label", {ON_TIME: keep_rate, DELAYED: 1.0})


def rebalance_at_random(
    labelled_flights: DataFrame, keep_rate: float = KEEP_RATE, seed: int = SEED
) -> DataFrame:
    """Randomly downsample the on-time rows of a Parquet table. Deterministic for the same input files."""
    return labelled_flights.filter(
        in_random_sample(row_position_columns(labelled_flights), keep_rate, seed)
    )


def rebalance_by_id(
    labelled_flights: DataFrame, keep_rate: float = KEEP_RATE
) -> DataFrame:
    """Downsample on-time rows by id hash, so the sample is independent of file layout."""
    return labelled_flights.filter(in_id_hash_sample(keep_rate))
