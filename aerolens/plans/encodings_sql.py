"""DuckDB reference queries for :mod:`aerolens.plans.encodings`."""

from aerolens.plans.common_sql import (
    ALL_FLIGHTS,
    CATEGORICAL_COLUMNS,
    HAS_NUMERIC_FEATURES,
    LABEL,
    NUMERIC_COLUMNS,
    vocabulary_lookup_sql,
    union_all,
    feature_vectors_sql,
    vocabulary,
)

_WITH_VOCABULARY = f"WITH vocabulary AS {vocabulary('flights_train')}"

CATEGORY_MAPPING = f"{_WITH_VOCABULARY} SELECT column_name, category, category_index, n FROM vocabulary"

_INDICES = ", ".join(
    f"coalesce({vocabulary_lookup_sql(column, 'category_index')}, "
    f"(SELECT count(*)::INT FROM vocabulary WHERE column_name = '{column}')) AS {column}_indexed"
    for column in ("carrier", "origin", "dest", "dofw")
)
CATEGORY_INDEX = (
    f"{_WITH_VOCABULARY} SELECT data_set, _id, {_INDICES} FROM {ALL_FLIGHTS} f"
)

UNSEEN_HOLDOUT_CATEGORIES = "SELECT * FROM " + union_all(
    f"""SELECT '{column}' AS column_name, {column}::VARCHAR AS category, count(*) AS n_rows,
               count(*) / (SELECT count(*) FROM flights_test) AS holdout_share
        FROM flights_test ANTI JOIN flights_train USING ({column}) WHERE {column} IS NOT NULL GROUP BY {column}"""
    for column in CATEGORICAL_COLUMNS
)

CARRIER_ONE_HOT = f"""
{_WITH_VOCABULARY},
indexed AS (
    SELECT _id, carrier, {vocabulary_lookup_sql("carrier", "category_index")} AS carrier_indexed,
           (SELECT count(DISTINCT carrier) FROM flights_train) AS k
    FROM flights_train f),
encoded AS (
    SELECT *, CASE WHEN carrier IS NOT NULL THEN [(i = carrier_indexed)::DOUBLE FOR i IN range(k)] END AS encoded_all
    FROM indexed)
SELECT _id, carrier, carrier_indexed, encoded_all, encoded_all[1:k - 1] AS encoded_drop_last FROM encoded
"""

FEATURE_SLOT_NAMES = f"""
{_WITH_VOCABULARY}
SELECT slot, column_name || '_encoded_' || category AS feature FROM vocabulary
UNION ALL {union_all(f"SELECT count(*)::INT + {offset}, '{column}' FROM vocabulary" for offset, column in enumerate(NUMERIC_COLUMNS))}
"""

HOLDOUT_FEATURE_VECTORS = feature_vectors_sql(
    f"flights_test WHERE {HAS_NUMERIC_FEATURES}",
    learned_from="flights_train",
    columns="_id",
)

_UNSEEN = " OR ".join(
    f"({column} IS NOT NULL AND {vocabulary_lookup_sql(column, 'slot')} IS NULL)"
    for column in CATEGORICAL_COLUMNS
)
MODEL_INPUT_VALIDATION = f"""
{_WITH_VOCABULARY}
SELECT * FROM (
    SELECT data_set, _id, {LABEL} IS NULL AS bad_delay, NOT {HAS_NUMERIC_FEATURES} AS missing_number,
           carrier || origin || dest || dofw IS NULL AS missing_category, {_UNSEEN} AS unseen_category
    FROM {ALL_FLIGHTS} f)
WHERE bad_delay OR missing_number OR missing_category OR unseen_category
"""
