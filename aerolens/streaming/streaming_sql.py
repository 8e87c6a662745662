"""DuckDB reference queries that compute the streaming jobs' final results from their source tables."""

from aerolens.plans.common_sql import (
    DELAY,
    FIELDS,
    PARSED_LINES,
    SCORED_BY_LATEST_MODEL,
)

INGESTED_FLIGHTS = f"""
SELECT file_name, line_no, data_set, {FIELDS} FROM {PARSED_LINES} WHERE status IN ('ok', 'bad_field')
"""

CURRENT_FLIGHTS = f"""
SELECT {FIELDS}, file_name, line_no FROM {PARSED_LINES} WHERE _id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY _id ORDER BY file_name DESC, line_no DESC) = 1
"""

CARRIER_DELAYS = f"""
SELECT carrier, count(*) AS n_flights, avg({DELAY}) AS avg_delay, max({DELAY}) AS max_delay,
       count(*) FILTER ({DELAY} > 40) AS n_late
FROM flights_train GROUP BY carrier
"""

DELAY_ALERTS = f"""
SELECT _id, carrier, origin, dest, crsdeptime, p_delayed FROM {SCORED_BY_LATEST_MODEL} WHERE prediction = 1
"""

DAILY_MODEL_QUALITY = rf"""
SELECT try_cast(regexp_extract(_id, '^[^_]*_(\d\d\d\d-\d\d-\d\d)(_|$)', 1) AS DATE) AS flight_date,
       count(*) FILTER (label = 1 AND prediction = 1) AS tp, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 0 AND prediction = 0) AS tn
FROM {SCORED_BY_LATEST_MODEL} WHERE label IS NOT NULL GROUP BY ALL
"""
