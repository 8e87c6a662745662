"""DuckDB reference queries for the jobs with deterministic results."""

from aerolens.plans.common_sql import (
    DELAY,
    FIELDS,
    HAS_NUMERIC_FEATURES,
    IN_REBALANCED_SAMPLE,
    LABEL,
    PARSED_LINES,
    percent,
    union_all,
    feature_vectors_sql,
)

MERGED_EXPORT = f"""
SELECT * REPLACE (nullif(_id, '') AS _id, nullif(carrier, '') AS carrier, nullif(origin, '') AS origin,
                  nullif(dest, '') AS dest)
FROM (SELECT {FIELDS} FROM {PARSED_LINES} WHERE status <> 'blank')
"""

QUARANTINED_LINES = f"""
SELECT file_name, line_no, status AS reason, bad_fields, raw_line
FROM {PARSED_LINES} WHERE status IN ('unreadable', 'bad_field')
"""

FILE_VALIDATION_SUMMARY = f"""
SELECT file_name, count(*) AS n_lines, count(*) FILTER (status = 'blank') AS n_blank,
       count(*) FILTER (malformed) AS n_malformed, min(line_no) FILTER (malformed) AS first_bad_line,
       NOT bool_or(malformed) AS accepted
FROM (SELECT *, status IN ('unreadable', 'bad_field') AS malformed FROM {PARSED_LINES}) GROUP BY file_name
"""

_STATISTICS = union_all(
    f"SELECT '{statistic}', '{column}', {statistic}({column}) FROM flights WHERE NOT isnan({column})"
    for statistic in ("count", "mean", "stddev", "min", "max")
    for column in ("dist", "crselapsedtime", "depdelay", "arrdelay")
)
_CLASS_SHARES = union_all(
    f"SELECT 'class_pct', '{label}', {percent(f'count(*) FILTER ({LABEL} = {label})', 'count(*)')} FROM flights"
    for label in (0, 1)
)
EXPLORATION_REPORT = f"""
WITH flights AS MATERIALIZED (SELECT * FROM {PARSED_LINES} WHERE data_set = 'train' AND status <> 'blank')
SELECT 'rows' AS section, NULL::VARCHAR AS item, count(*)::DOUBLE AS amount FROM flights
UNION ALL {_STATISTICS}
UNION ALL (SELECT 'longest', (row_number() OVER (ORDER BY depdelay DESC))::VARCHAR, depdelay
           FROM (SELECT depdelay FROM flights WHERE NOT isnan(depdelay) ORDER BY 1 DESC LIMIT 5))
UNION ALL SELECT 'avg_delay', carrier, avg({DELAY}) FROM flights GROUP BY carrier
UNION ALL SELECT 'late_count', carrier, count(*) FROM flights WHERE {DELAY} > 40 GROUP BY carrier
UNION ALL {_CLASS_SHARES}
"""

_SAMPLED_FLIGHTS = f"""(
    SELECT *, {LABEL} AS label FROM flights_train
    WHERE {IN_REBALANCED_SAMPLE} AND {HAS_NUMERIC_FEATURES} AND carrier || origin || dest || dofw IS NOT NULL)"""
TRAINING_VECTORS = feature_vectors_sql(
    _SAMPLED_FLIGHTS, learned_from=_SAMPLED_FLIGHTS, columns="_id, label"
)

JOINED_LINES_WITH_SOURCES = """
SELECT photo_file, photo_line, time_file, time_line, photo_id, created_dt, likes
FROM (SELECT file_name AS photo_file, line_no AS photo_line, split_part(raw_line, ',', 2) AS photo_id,
             split_part(raw_line, ',', 4) AS likes FROM photo_lines)
JOIN (SELECT file_name AS time_file, line_no AS time_line, split_part(raw_line, ',', 1) AS photo_id,
             split_part(raw_line, ',', 2) AS created_dt FROM photo_time_lines) USING (photo_id)
WHERE photo_id NOT IN ('', 'PhotoId') AND likes <> '' AND created_dt <> ''
"""

JOINED_LINES = f"SELECT photo_id, created_dt, likes FROM ({JOINED_LINES_WITH_SOURCES})"
