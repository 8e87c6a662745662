"""Data quality checks for issues in the training and hold-out sets that would bias or break a model."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.flights.labels import has_label
from aerolens.flights.records import FEATURES, FLIGHT_COLUMNS, HOLDOUT, TRAIN
from aerolens.functions.numbers import nan_to_null
from aerolens.operators.joins import lookup_join
from aerolens.operators.merging import union_with_source
from aerolens.operators.profiling import unpivot_as_strings
from aerolens.operators.vocabulary import Vocabulary


def find_duplicate_ids(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return each duplicate id with its number of distinct versions and whether it appears in both sets."""
    flights = _union_train_holdout(train, holdout).filter(F.isnotnull("_id"))
    # Duplicates are rare, so find them using only the id column before comparing full rows.
    duplicate_ids = flights.groupBy("_id").count().filter("count > 1").select("_id")
    versions = (
        lookup_join(flights, duplicate_ids, ["_id"], "left_semi")
        .groupBy(*FLIGHT_COLUMNS)
        .agg(
            F.count("*").alias("n_copies"),
            F.count_if(F.col("data_set") == TRAIN).alias("n_train"),
        )
    )
    return versions.groupBy("_id").agg(
        F.sum("n_copies").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.min(nan_to_null("depdelay")).alias("min_depdelay"),
        F.max(nan_to_null("depdelay")).alias("max_depdelay"),
        F.expr("sum(n_train) BETWEEN 1 AND sum(n_copies) - 1 AS in_both_sets"),
    )


def find_unseen_categories(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return categories found only in the hold-out set, with their row count and fraction of hold-out rows."""
    n_holdout = holdout.groupBy().count().scalar()
    return (
        unpivot_as_strings(
            _union_train_holdout(train, holdout), FEATURES.categories, keep=["data_set"]
        )
        .filter(F.isnotnull("category"))
        .groupBy("column_name", "category")
        .agg(
            F.count("*").alias("n_rows"),
            F.bool_and(F.col("data_set") == HOLDOUT).alias("unseen"),
        )
        .filter("unseen")
        .select(
            "column_name",
            "category",
            "n_rows",
            (F.col("n_rows") / n_holdout).alias("holdout_share"),
        )
    )


def find_invalid_model_inputs(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return flights with a missing label, a missing feature or an unseen category, with one flag per check."""
    checks = {
        "bad_delay": ~has_label(),
        "missing_number": ~FEATURES.has_numbers(),
        "missing_category": ~FEATURES.has_categories(),
    }
    # The vocabulary is fitted on the training set, so only the hold-out set needs the lookup.
    indexed = Vocabulary.fit(train, FEATURES.categories).index(holdout)
    unseen = [
        F.isnotnull(column) & F.isnull(f"{column}_indexed")
        for column in FEATURES.categories
    ]
    flags = [*checks, "unseen_category"]
    return _union_train_holdout(
        train.withColumns({**checks, "unseen_category": F.lit(False)}).select(
            "_id", *flags
        ),
        indexed.withColumns(
            {**checks, "unseen_category": reduce(operator.or_, unseen)}
        ).select("_id", *flags),
    ).filter(" OR ".join(flags))


def _union_train_holdout(train: DataFrame, holdout: DataFrame) -> DataFrame:
    return union_with_source({TRAIN: train, HOLDOUT: holdout}, "data_set")
