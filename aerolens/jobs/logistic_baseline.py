"""Export flights as Spark ML vectors for other estimators, and fit a logistic regression baseline on them.

The output directory contains these Parquet tables:

=================== ==========================================================================
``train``           ``_id``, ``label`` and the ``features`` vector; likewise for ``holdout``
``slots``           the name of each vector slot; use ``vocabulary`` to encode new flights
``predictions``     each usable holdout flight with its delay probability
``holdout_metrics`` holdout confusion counts and weighted F1, predicting a delay above 0.5
=================== ==========================================================================

``model`` is the saved ``LogisticRegressionModel``, written only if the training set contains both classes.
"""

import math
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.flights.labels import get_usable_flights
from aerolens.flights.records import FEATURES
from aerolens.operators.metrics import compute_confusion_counts, weighted_f1
from aerolens.operators.vectors import get_slot_names
from aerolens.operators.vocabulary import Vocabulary
from aerolens.runtime.folders import publish, read_parquet_paths, write_table
from aerolens.runtime.scratch import scratch_path
from aerolens.runtime.session import run_concurrently
from aerolens.sources.tables import read_typed_flights, table_path
from aerolens.trees.spark_ml import with_features

# L2 regularization strength: the weight of the squared standardized coefficients, relative to the mean log loss.
REG_PARAM = 0.005


def run_logistic_baseline(
    spark: SparkSession,
    flights: str,
    holdout_flights: str,
    output: str,
    penalty: float = REG_PARAM,
) -> DataFrame:
    """Encode both tables with the training vocabulary, fit on the stored vectors, and return the predictions.

    Only labeled flights with finite numeric features are used. If the training set has a single class, its label is
    used as the probability for every flight; if the training set is empty, the probability is null.
    """
    with publish(spark, output) as staging_dir:
        splits = {
            "train": _read_finite_flights(spark, flights),
            "holdout": _read_finite_flights(spark, holdout_flights),
        }
        vocabulary = Vocabulary.fit(splits["train"], FEATURES.categories)
        train, holdout, *_ = run_concurrently(
            spark,
            *[
                partial(_write_feature_vectors, df, vocabulary, f"{staging_dir}/{name}")
                for name, df in splits.items()
            ],
            lambda: get_slot_names(vocabulary, FEATURES.numbers).write.parquet(
                f"{staging_dir}/slots"
            ),
            lambda: vocabulary.save(f"{staging_dir}/vocabulary"),
        )
        n_slots = F.lit(sum(vocabulary.sizes.values()) + len(FEATURES.numbers)).alias(
            "n_slots"
        )
        scored = _fit_and_score(train, holdout, penalty, f"{staging_dir}/model")
        predictions = write_table(
            scored.select("_id", "label", n_slots, "p_delayed"),
            f"{staging_dir}/predictions",
        )
        confusion_counts = compute_confusion_counts(
            predictions.withColumn(
                "prediction", (F.col("p_delayed") > 0.5).cast("double")
            )
        )
        confusion_counts.withColumn("weighted_f1", weighted_f1()).write.parquet(
            f"{staging_dir}/holdout_metrics"
        )
    return read_parquet_paths(spark, [f"{output}/predictions"], predictions.schema)


def delay_logistic_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline on the training flights and return the delay probability of each usable holdout flight."""
    train_path = table_path(data_dir, "flights_train")
    holdout_path = table_path(data_dir, "flights_test")
    return run_logistic_baseline(
        spark, train_path, holdout_path, scratch_path(spark, "baseline")
    )


def _read_finite_flights(spark: SparkSession, path: str) -> DataFrame:
    max_abs_value = F.greatest(
        *[F.abs(F.col(column).cast("double")) for column in FEATURES.numbers]
    )
    return get_usable_flights(read_typed_flights(spark, path)).filter(
        max_abs_value < math.inf
    )


def _write_feature_vectors(
    flights: DataFrame, vocabulary: Vocabulary, path: str
) -> DataFrame:
    return write_table(
        with_features(flights, FEATURES, vocabulary).select("_id", "label", "features"),
        path,
    )


def _fit_and_score(
    train: DataFrame, holdout: DataFrame, penalty: float, path: str
) -> DataFrame:
    min_label, max_label = train.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return holdout.withColumn("p_delayed", F.lit(min_label).cast("double"))
    model = LogisticRegression(regParam=2 * penalty, maxIter=500, tol=1e-9).fit(train)
    model.save(path)
    return model.transform(holdout).withColumn(
        "p_delayed", vector_to_array("probability")[1]
    )
