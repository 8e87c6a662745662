"""Categorical indexing and vector encoding, using a vocabulary fitted on the training set."""

from pyspark.sql import DataFrame, SparkSession

from aerolens.flights.checks import find_invalid_model_inputs, find_unseen_categories
from aerolens.flights.records import FEATURES
from aerolens.operators.merging import union_with_source
from aerolens.operators.vectors import assemble_vectors, one_hot, get_slot_names
from aerolens.operators.vocabulary import UnknownCategoryPolicy, Vocabulary
from aerolens.sources.tables import read_flight_sets, read_table


def category_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the index and training set frequency of each carrier, airport and weekday.

    Each column's most frequent value has index 0. Ties are broken by code point, and nulls are not indexed.
    """
    return _fit_vocabulary(spark, data_dir).entries


def category_index(
    spark: SparkSession, data_dir: str, unknown: UnknownCategoryPolicy = "keep"
) -> DataFrame:
    """Return the category indices for all flights.

    By default, null and unseen values get the last index plus one. ``unknown="skip"`` drops those rows,
    and ``unknown="error"`` fails the query on them.
    """
    indexed_df = _fit_vocabulary(spark, data_dir).index(
        union_with_source(read_flight_sets(spark, data_dir), "data_set"), unknown
    )
    return indexed_df.select(
        "data_set",
        "_id",
        "carrier_indexed",
        "origin_indexed",
        "dest_indexed",
        "dofw_indexed",
    )


def unseen_holdout_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hold-out categories that are absent from the training set, with their frequencies.

    A model has no indicator for these categories, so it scores such flights on their other features alone.
    """
    return find_unseen_categories(*read_flight_sets(spark, data_dir).values())


def carrier_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each training flight's carrier, both with and without the last category.

    Dropping one category keeps the features linearly independent. A null carrier produces null vectors.
    """
    flights_df = read_table(spark, data_dir, "flights_train").select("_id", "carrier")
    vocabulary = Vocabulary.fit(flights_df, ["carrier"])
    n_carriers = vocabulary.sizes["carrier"]
    return vocabulary.index(flights_df).withColumns(
        {
            "encoded_all": one_hot("carrier_indexed", n_carriers),
            "encoded_drop_last": one_hot("carrier_indexed", n_carriers, drop_last=True),
        }
    )


def feature_slot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature name for each slot in the feature vector.

    Carrier, destination, origin and weekday categories come first, in that order, followed by the numeric features.
    """
    return get_slot_names(_fit_vocabulary(spark, data_dir), FEATURES.numbers)


def holdout_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse feature vector for each hold-out flight with complete numeric features.

    The vectors use the training set's layout, so they are compatible with models trained on it.
    """
    holdout_df = read_table(spark, data_dir, "flights_test").filter(
        FEATURES.has_numbers()
    )
    vectors_df = assemble_vectors(
        holdout_df, _fit_vocabulary(spark, data_dir), FEATURES.numbers
    )
    return vectors_df.select("_id", "n_slots", "slots", "entries")


def model_input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights that would fail strict labelling, encoding or scoring, with a flag per failure reason."""
    return find_invalid_model_inputs(*read_flight_sets(spark, data_dir).values())


def _fit_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    return Vocabulary.fit(
        read_table(spark, data_dir, "flights_train"), FEATURES.categories
    )
