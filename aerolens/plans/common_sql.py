"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Constants are deliberately redefined rather than imported, so the library's values are verified independently.
"""

CATEGORICAL_COLUMNS = ("carrier", "dest", "origin", "dofw")
NUMERIC_COLUMNS = ("crsdephour", "crselapsedtime", "crsarrtime", "crsdeptime", "dist")
FIELDS = "_id, dofw, carrier, origin, dest, crsdephour, crsdeptime, depdelay, crsarrtime, arrdelay, crselapsedtime, dist"

DELAY = "if(isnan(depdelay), NULL, depdelay)"
LABEL = f"(CASE WHEN {DELAY} >= 40 THEN 1 WHEN {DELAY} >= 0 THEN 0 END)::DOUBLE"
ID_HASH = "('0x' || md5(coalesce(_id, ''))[1:8])::BIGINT"
IN_REBALANCED_SAMPLE = f"({LABEL} = 1 OR ({LABEL} = 0 AND {ID_HASH} % 10000 < 2900))"
HAS_NUMERIC_FEATURES = f"coalesce({' AND '.join(f'NOT isnan({column}::DOUBLE)' for column in NUMERIC_COLUMNS)}, false)"

ALL_FLIGHTS = "(SELECT 'train' AS data_set, * FROM flights_train UNION ALL SELECT 'test', * FROM flights_test)"


def union_all(queries) -> str:
    return "(" + " UNION ALL ".join(queries) + ")"


def percent(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage rounded half to even to two decimal places, using integer arithmetic."""
    denominator = f"nullif({denominator}, 0)"
    quotient = f"(10000 * {numerator} // {denominator})"
    twice_remainder = f"(2 * (10000 * {numerator} % {denominator}))"
    return f"({quotient} + ({twice_remainder} + {quotient} % 2 > {denominator})::INT) / 100"


def vocabulary(flights: str) -> str:
    """Build a subquery returning each category in ``flights`` with its count, index and vector slot."""
    counts_sql = union_all(
        f"SELECT {position} AS position, '{column}' AS column_name, {column}::VARCHAR AS category, count(*) AS n "
        f"FROM {flights} WHERE {column} IS NOT NULL GROUP BY {column}"
        for position, column in enumerate(CATEGORICAL_COLUMNS)
    )
    return f"""(
        SELECT column_name, category, n,
               (row_number() OVER (PARTITION BY position ORDER BY n DESC, category) - 1)::INT AS category_index,
               (row_number() OVER (ORDER BY position, n DESC, category) - 1)::INT AS slot
        FROM {counts_sql})"""


def vocabulary_lookup_sql(column: str, result_col: str) -> str:
    """Build a subquery that looks up the vocabulary's ``result_col`` for ``column`` of the outer flight row ``f``."""
    return f"(SELECT {result_col} FROM vocabulary WHERE column_name = '{column}' AND category = f.{column}::VARCHAR)"


def feature_vectors_sql(flights: str, learned_from: str, columns: str) -> str:
    """Build a query selecting ``columns`` followed by the sparse feature vector for each row of ``flights``."""
    elements = [
        f"{{'slot': {vocabulary_lookup_sql(column, 'slot')}, 'entry': 1::DOUBLE}}"
        for column in CATEGORICAL_COLUMNS
    ]
    elements += [
        f"{{'slot': n_values + {offset}, 'entry': {column}::DOUBLE}}"
        for offset, column in enumerate(NUMERIC_COLUMNS)
    ]
    return f"""
        WITH vocabulary AS {vocabulary(learned_from)},
        sized AS (SELECT *, (SELECT count(*)::INT FROM vocabulary) AS n_values FROM {flights}),
        dense AS (SELECT *, [{", ".join(elements)}] AS cells FROM sized f)
        SELECT {columns}, n_values + 5 AS n_slots,
               [c.slot FOR c IN cells IF c.slot IS NOT NULL AND c.entry <> 0] AS slots,
               [c.entry FOR c IN cells IF c.slot IS NOT NULL AND c.entry <> 0] AS entries
        FROM dense"""


def _json_field(column: str) -> str:
    path = "'$.dofW'" if column == "dofw" else f"'$.{column}'"
    raw_value = f"json_extract_string(doc, {path})"
    json_type = f"json_type(doc, {path})"
    if column in ("_id", "carrier", "origin", "dest"):
        return f"{raw_value} AS {column}"
    if column in ("dofw", "crsdephour"):
        return f"CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT') THEN try_cast({raw_value} AS INT) END AS {column}"
    return f"CASE WHEN {json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast({raw_value} AS DOUBLE) END AS {column}"


_BAD_FIELD_CHECKS = ", ".join(
    f"CASE WHEN json_type(doc, '$.{name}') <> 'NULL' AND {name} IS NULL THEN '{name}' END"
    for name in (
        "arrdelay",
        "crsarrtime",
        "crsdephour",
        "crsdeptime",
        "crselapsedtime",
        "depdelay",
        "dist",
        "dofW",
    )
)

PARSED_LINES = f"""(
    WITH valid AS (SELECT *, CASE WHEN json_valid(raw_line) THEN raw_line END AS doc FROM flight_lines),
    typed AS (SELECT *, {", ".join(map(_json_field, FIELDS.split(", ")))} FROM valid),
    checked AS (SELECT *, nullif(concat_ws(',', {_BAD_FIELD_CHECKS}), '') AS bad_fields FROM typed)
    SELECT *, CASE WHEN regexp_full_match(raw_line, '\\s*') THEN 'blank'
                   WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                   WHEN bad_fields IS NOT NULL THEN 'bad_field'
                   ELSE 'ok' END AS status
    FROM checked)"""

_FEATURE_VALUE = (
    "CASE n.feature "
    + " ".join(f"WHEN '{column}' THEN f.{column}" for column in NUMERIC_COLUMNS)
    + " ".join(
        f" WHEN '{column}_encoded_' || f.{column} THEN 1"
        for column in CATEGORICAL_COLUMNS
    )
    + " ELSE 0 END"
)

# Hold-out flights with complete numeric features: one row per flight and saved tree, with its label and leaf node.
SCORED = f"""(
    WITH RECURSIVE flights AS MATERIALIZED (
        SELECT row_number() OVER () AS flight, *, {LABEL} AS label FROM flights_test WHERE {HAS_NUMERIC_FEATURES}),
    walk AS (
        SELECT flight, unnest((SELECT list(model_id) FROM saved_trees WHERE node_no = 0)) AS model_id,
               0::BIGINT AS node_no
        FROM flights
        UNION ALL
        SELECT flight, model_id, CASE WHEN {_FEATURE_VALUE} <= n.threshold THEN left_child ELSE right_child END
        FROM walk JOIN saved_trees n USING (model_id, node_no) JOIN flights f USING (flight)
        WHERE left_child >= 0)
    SELECT f.*, model_id, node_no AS leaf_no, prediction, n_delayed / (n_on_time + n_delayed) AS p_delayed
    FROM walk JOIN saved_trees USING (model_id, node_no) JOIN flights f USING (flight)
    WHERE left_child < 0)"""

SCORED_BY_LATEST_MODEL = (
    f"(SELECT * FROM {SCORED} WHERE model_id = (SELECT max(model_id) FROM saved_trees))"
)
