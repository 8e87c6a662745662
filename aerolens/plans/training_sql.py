"""DuckDB reference queries for the exact queries in :mod:`aerolens.plans.training`."""

from aerolens.plans.common_sql import (
    CATEGORICAL_COLUMNS,
    HAS_NUMERIC_FEATURES,
    LABEL,
    NUMERIC_COLUMNS,
    union_all,
)

_ROOT = f"(SELECT *, {LABEL} AS label, '' AS path FROM flights_train WHERE {LABEL} IS NOT NULL AND {HAS_NUMERIC_FEATURES})"


def _candidate_splits_sql(flights: str) -> str:
    """Build a subquery of all candidate splits per node. The ``path`` column identifies each flight's node."""
    numeric_splits = [
        f"""SELECT path, '{column}' AS feature, ({column}::DOUBLE + lead({column}) OVER w) / 2 AS threshold,
                   sum(count(*)) OVER w AS n_left, sum(sum(label)) OVER w AS p_left
            FROM {flights} GROUP BY path, {column} WINDOW w AS (PARTITION BY path ORDER BY {column})"""
        for column in NUMERIC_COLUMNS
    ]
    categorical_splits = [
        f"""SELECT path, '{column}_encoded_' || {column}, 0.5, sum(count(*)) OVER (PARTITION BY path) - count(*),
                   sum(sum(label)) OVER (PARTITION BY path) - sum(label)
            FROM {flights} GROUP BY path, {column}"""
        for column in CATEGORICAL_COLUMNS
    ]
    return f"""(
        SELECT *, n - n_left AS n_right, p - p_left AS p_right, 2 * p / n * (1 - p / n) AS own,
               2 * (p_left * (1 - p_left / n_left) + p_right * (1 - p_right / n_right)) / n AS impurity
        FROM {union_all(f"({query})" for query in numeric_splits + categorical_splits)}
        JOIN (SELECT path, count(*) AS n, sum(label) AS p FROM {flights} GROUP BY path) USING (path)
        WHERE feature IS NOT NULL AND n_left > 0 AND n_left < n)"""


BEST_SPLIT_PER_FEATURE = f"""
WITH usable AS {_ROOT},
near AS (SELECT * FROM {_candidate_splits_sql("usable")} QUALIFY impurity <= min(impurity) OVER (PARTITION BY feature) + 1e-12)
SELECT feature, threshold, impurity, n_left::BIGINT AS n_left, n_right::BIGINT AS n_right
FROM near QUALIFY threshold = min(threshold) OVER (PARTITION BY feature)
"""


def _tree_level_sql(depth: int) -> str:
    """Build CTEs that select the best split for each node at ``depth`` and assign flights to child nodes."""
    when_clauses = " ".join(
        [f"WHEN '{column}' THEN {column}" for column in NUMERIC_COLUMNS]
        + [
            f"WHEN '{column}_encoded_' || {column} THEN 1"
            for column in CATEGORICAL_COLUMNS
        ]
    )
    return f"""
    splits_{depth} AS MATERIALIZED (
        SELECT path, feature, threshold
        FROM (SELECT *, min(impurity) OVER (PARTITION BY path) AS lowest FROM {_candidate_splits_sql(f"flights_{depth}")})
        WHERE own - lowest > 1e-12 AND impurity <= lowest + 1e-12
        QUALIFY row_number() OVER (PARTITION BY path ORDER BY feature, threshold) = 1),
    flights_{depth + 1} AS MATERIALIZED (
        SELECT f.* EXCLUDE (path), path || if(CASE feature {when_clauses} ELSE 0 END <= threshold, 'L', 'R') AS path
        FROM flights_{depth} f JOIN splits_{depth} USING (path))"""


EXACT_GREEDY_TREE = f"""
WITH flights_0 AS MATERIALIZED {_ROOT}, {", ".join(map(_tree_level_sql, range(5)))},
counts AS (
    SELECT path, count(*) FILTER (label = 0) AS n_on_time, count(*) FILTER (label = 1) AS n_delayed
    FROM {union_all([*(f"SELECT path, label FROM flights_{depth}" for depth in range(6)), "SELECT '', NULL"])}
    GROUP BY path)
SELECT path AS node_path, feature, threshold, n_on_time, n_delayed, (n_delayed > n_on_time)::DOUBLE AS prediction
FROM counts LEFT JOIN {union_all(f"SELECT * FROM splits_{depth}" for depth in range(5))} USING (path)
"""
