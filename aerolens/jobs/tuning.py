"""Grid search over the keep rate, maximum bin count and maximum depth of the delay tree.

Validating on rebalanced rows would favor the keep rate that produced them. Instead, each tree is trained on the
rebalanced rows of the other folds and evaluated on its full validation fold, with the original class distribution.
The flights are read once, and the trees for all keep rates and folds share each pass over the data.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, product
from statistics import fmean
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.flights.labels import get_usable_flights
from aerolens.flights.rebalancing import in_id_hash_sample
from aerolens.flights.records import FEATURES
from aerolens.operators.metrics import weighted_f1
from aerolens.operators.sampling import with_fold
from aerolens.runtime.folders import publish, read_parquet_paths
from aerolens.runtime.scratch import scratch_path
from aerolens.runtime.sizing import create_local_dataframe
from aerolens.sources.tables import read_typed_flights, table_path
from aerolens.trees.growth import grow_trees
from aerolens.trees.model import TreeModel
from aerolens.trees.selection import (
    DEPTHS,
    N_FOLDS,
    compute_validation_confusion_counts,
)
from aerolens.trees.training_rows import MAX_BINS, packed

_SCORE_SCHEMA = (
    "keep_pct int, max_bins int, max_depth int, fold int, n_train bigint, "
    "tp bigint, fp bigint, fn bigint, tn bigint, avg_f1 double, is_best boolean"
)


@dataclass(frozen=True)
class TuningGrid:
    """On-time sampling percentages, bin limits and depths to cross-validate over ``n_folds`` folds.

    Flights are sampled by id hash. ``seed`` changes which ids are sampled, but not the fold assignment.
    """

    keep_pcts: Sequence[int] = (29, 50, 100)
    bin_limits: Sequence[int] = (32, MAX_BINS)
    depths: Sequence[int] = DEPTHS
    n_folds: int = N_FOLDS
    seed: int | None = None


class _Hyperparameters(NamedTuple):
    keep_pct: int
    max_bins: int
    max_depth: int


class _TrialResult(NamedTuple):
    setting: _Hyperparameters
    fold: int
    counts: tuple[int, ...]
    f1: float


def run_tuning(
    spark: SparkSession, flights: str, output: str, grid: TuningGrid = TuningGrid()
) -> DataFrame:
    """Write the scores for each hyperparameter combination and fold to ``output/scores``, and return them.

    The best combination has the highest mean weighted F1, with ties broken by the smallest parameter values. It is
    refit on its rebalanced sample of all folds and saved to ``output/model``, for ``TreeModel.load``.
    """
    with publish(spark, output) as staging_dir:
        usable_flights = get_usable_flights(read_typed_flights(spark, flights))
        trials = sorted(_cross_validate(usable_flights, grid))
        mean_f1 = {
            params: fmean(t.f1 for t in fold_trials)
            for params, fold_trials in groupby(trials, lambda t: t.setting)
        }
        best_params = max(mean_f1, key=mean_f1.get)
        scores = [
            (
                *t.setting,
                t.fold,
                *t.counts,
                mean_f1[t.setting],
                t.setting == best_params,
            )
            for t in trials
        ]
        create_local_dataframe(spark, scores, _SCORE_SCHEMA).coalesce(1).write.parquet(
            f"{staging_dir}/scores"
        )

        rebalanced = usable_flights.filter(
            in_id_hash_sample(best_params.keep_pct / 100, grid.seed)
        )
        model = TreeModel.fit(
            rebalanced, FEATURES, best_params.max_depth, best_params.max_bins
        )
        settings = best_params._asdict() | {"n_folds": grid.n_folds, "seed": grid.seed}
        TreeModel(FEATURES, model.tree, model.vocabulary, settings).save(
            f"{staging_dir}/model"
        )
    return read_parquet_paths(spark, [f"{output}/scores"], _SCORE_SCHEMA)


def delay_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune on the training flights and return confusion counts per keep rate, bin limit, depth and fold.

    ``is_best`` flags the best combination.
    """
    return run_tuning(
        spark, table_path(data_dir, "flights_train"), scratch_path(spark, "tuning")
    )


def _cross_validate(df: DataFrame, grid: TuningGrid) -> Iterator[_TrialResult]:
    fit_configs = list(product(sorted(set(grid.keep_pcts)), range(grid.n_folds)))
    depths = sorted(set(grid.depths))
    train_filters = [
        in_id_hash_sample(keep_pct / 100, grid.seed) & (F.col("fold") != fold)
        for keep_pct, fold in fit_configs
    ]
    fold_filters = [F.col("fold") == fold for fold in range(grid.n_folds)]
    with packed(
        with_fold(df, "_id", grid.n_folds),
        FEATURES,
        [*train_filters, *fold_filters],
        max_bins=None,
    ) as training:
        validation_sets = [
            training.segment(len(fit_configs) + fold) for _, fold in fit_configs
        ]
        for max_bins in set(grid.bin_limits):
            trees = grow_trees(
                training.binned(max_bins), depths[-1], n_subsets=len(fit_configs)
            )
            confusion_counts = compute_validation_confusion_counts(
                training, trees, validation_sets, depths
            )
            for row in confusion_counts.withColumn("f1", weighted_f1()).collect():
                (keep_pct, fold), n_train = (
                    fit_configs[row.tree_no],
                    trees[row.tree_no].n_rows,
                )
                counts = n_train, row.tp, row.fp, row.fn, row.tn
                yield _TrialResult(
                    _Hyperparameters(keep_pct, max_bins, row.max_depth),
                    fold,
                    counts,
                    row.f1 or 0.0,
                )
