"""DuckDB reference queries for :mod:`aerolens.plans.profiles`."""

from aerolens.plans.common_sql import (
    ALL_FLIGHTS,
    CATEGORICAL_COLUMNS,
    DELAY,
    FIELDS,
    union_all,
)

FLIGHTS_UNION = f"SELECT * EXCLUDE (data_set, _id) FROM {ALL_FLIGHTS}"

FLIGHT_NUMERIC_SUMMARY = "SELECT * FROM " + union_all(
    f"""SELECT '{column}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev,
               min(x) AS min_value, max(x) AS max_value
        FROM (SELECT {column} AS x FROM flights_train WHERE NOT isnan({column}))"""
    for column in ("dist", "crselapsedtime", "depdelay", "arrdelay")
)

FLIGHT_COMPLETENESS_PROFILE = "SELECT * FROM " + union_all(
    f"""SELECT '{data_set}' AS data_set, '{column}' AS column_name, count(*) AS n_rows,
               count(*) FILTER ({column} IS NULL) AS n_null,
               count(*) FILTER (typeof({column}) = 'DOUBLE' AND isnan(try_cast({column} AS DOUBLE))) AS n_nan,
               count(*) FILTER ({column}::VARCHAR = '') AS n_empty
        FROM flights_{data_set}"""
    for data_set in ("train", "test")
    for column in FIELDS.split(", ")
)

CATEGORY_DISTINCT_COUNTS = "SELECT * FROM " + union_all(
    f"SELECT '{column}' AS column_name, count(*) AS n_distinct FROM (SELECT DISTINCT {column} FROM flights_train)"
    for column in CATEGORICAL_COLUMNS
)

DISTINCT_CARRIER_ROUTES = f"SELECT DISTINCT carrier, origin, dest FROM {ALL_FLIGHTS}"

REPEATED_FLIGHT_IDS = f"""
SELECT _id, count(*) AS n_rows, count(DISTINCT ({FIELDS})) AS n_versions, min({DELAY}) AS min_depdelay,
       max({DELAY}) AS max_depdelay, count(DISTINCT data_set) = 2 AS in_both_sets
FROM {ALL_FLIGHTS} WHERE _id IS NOT NULL GROUP BY _id HAVING n_rows > 1
"""
