"""DuckDB reference queries for :mod:`aerolens.plans.samples`."""

from aerolens.plans.common_sql import ID_HASH, IN_REBALANCED_SAMPLE, LABEL, percent

REPEATABLE_FLIGHT_SAMPLE = f"""
SELECT _id, carrier, origin, dest, depdelay, {ID_HASH} % 10000 < 10 AS in_small_sample
FROM flights_train WHERE {ID_HASH} % 10000 < 100
"""

REPEATABLE_STRATIFIED_SAMPLE = (
    f"SELECT *, {LABEL} AS delayed FROM flights_train WHERE {IN_REBALANCED_SAMPLE}"
)

BALANCED_DOWNSAMPLE = f"""
SELECT _id, depdelay, delayed, m / n AS keep_rate
FROM (SELECT *, count(*) OVER (PARTITION BY delayed) AS n,
             least(sum(delayed) OVER (), sum(1 - delayed) OVER ())::BIGINT AS m
      FROM (SELECT *, {LABEL} AS delayed FROM flights_train) WHERE delayed IS NOT NULL)
WHERE {ID_HASH} % 10000 * n < 10000 * m
"""

CLASS_BALANCE = f"""
WITH staged AS (
    SELECT 'before' AS stage, {LABEL} AS delayed FROM flights_train
    UNION ALL SELECT 'after', {LABEL} FROM flights_train WHERE {IN_REBALANCED_SAMPLE}),
counts AS (
    SELECT c.stage, c.delayed::DOUBLE AS delayed, count(s.stage) AS n
    FROM (VALUES ('before', 0), ('before', 1), ('before', NULL), ('after', 0), ('after', 1)) c (stage, delayed)
    LEFT JOIN staged s ON s.stage = c.stage AND s.delayed IS NOT DISTINCT FROM c.delayed
    GROUP BY ALL)
SELECT stage, delayed, n, {percent("n", "total")} AS pct
FROM (SELECT *, sum(n) OVER (PARTITION BY stage) AS total FROM counts)
"""

FOLD_ASSIGNMENT = f"SELECT _id, ({ID_HASH} % 3)::INT AS fold FROM flights_train"
