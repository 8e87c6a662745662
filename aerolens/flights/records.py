"""Flight record schema and the feature columns used by delay models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerolens.functions.text import parse_strict_date
from aerolens.operators.features import FeatureSet

# The twelve fields of a flight record, in source file order.
FLIGHT_TYPES = {
    "_id": "string",
    "dofw": "int",
    "carrier": "string",
    "origin": "string",
    "dest": "string",
    "crsdephour": "int",
    "crsdeptime": "double",
    "depdelay": "double",
    "crsarrtime": "double",
    "arrdelay": "double",
    "crselapsedtime": "double",
    "dist": "double",
}
FLIGHT_COLUMNS = tuple(FLIGHT_TYPES)
FLIGHT_SCHEMA = ", ".join(
    f"{column} {data_type}" for column, data_type in FLIGHT_TYPES.items()
)

# Features available before departure, in feature vector order.
FEATURES = FeatureSet(
    categories=("carrier", "dest", "origin", "dofw"),
    numbers=("crsdephour", "crselapsedtime", "crsarrtime", "crsdeptime", "dist"),
)

# Dataset split names.
TRAIN, HOLDOUT = "train", "test"


def flight_date() -> Column:
    """Parse the date from an id of the form ``CARRIER_YYYY-MM-DD_...``; null if it has no valid date."""
    return parse_strict_date(F.split_part("_id", F.lit("_"), F.lit(2)))
