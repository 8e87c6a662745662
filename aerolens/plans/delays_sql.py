"""DuckDB reference queries for :mod:`aerolens.plans.delays`."""

from aerolens.plans.common_sql import ALL_FLIGHTS, DELAY, LABEL, union_all

AVG_DELAY_BY_CARRIER = f"""
SELECT carrier, avg({DELAY}) AS avg_delay FROM flights_train GROUP BY ALL ORDER BY avg_delay DESC NULLS LAST
"""

LATE_COUNT_BY_CARRIER = f"""
SELECT carrier, count(*) AS count_depdelay FROM flights_train WHERE {DELAY} > 40 GROUP BY ALL ORDER BY 2 DESC
"""

LONGEST_DEPARTURE_DELAYS = """
SELECT (row_number() OVER (ORDER BY depdelay DESC, carrier, origin, dest, crsdephour, dist, dofw))::INT AS place,
       carrier, origin, dest, depdelay, crsdephour, dist, dofw
FROM flights_train WHERE NOT isnan(depdelay) QUALIFY place <= 5
"""

LONGEST_DELAYS_PER_ORIGIN = f"""
SELECT origin, (row_number() OVER (PARTITION BY origin ORDER BY depdelay DESC, _id, carrier, dest))::INT AS place,
       _id, carrier, dest, depdelay
FROM {ALL_FLIGHTS} WHERE NOT isnan(depdelay) QUALIFY place <= 5
"""

DELAY_LABELS = f"""
SELECT _id, dofw, carrier, origin, dest, depdelay,
       CASE WHEN depdelay IS NULL THEN 'missing' WHEN isnan(depdelay) THEN 'not_a_number'
            WHEN depdelay < 0 THEN 'negative' ELSE 'ok' END AS delay_status,
       {LABEL} AS delayed, ({DELAY} >= 40)::DOUBLE AS delayed_clamped
FROM flights_train
"""

DELAY_BANDS_BY_CARRIER = f"""
SELECT carrier, band, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY carrier) AS carrier_share
FROM (SELECT carrier, CASE WHEN {DELAY} >= 120 THEN 3 WHEN {DELAY} >= 40 THEN 2
                           WHEN {DELAY} >= 15 THEN 1 WHEN {DELAY} >= 0 THEN 0 END AS band
      FROM flights_train)
GROUP BY carrier, band
"""

DELAY_RATE_BY_FACTOR = "SELECT * FROM " + union_all(
    f"""SELECT '{factor}' AS factor, {factor}::VARCHAR AS factor_value, count(*) AS n_flights,
               sum({LABEL})::BIGINT AS n_delayed, sum({LABEL}) / count(*) AS delay_rate, avg(depdelay) AS avg_delay
        FROM flights_train WHERE {LABEL} IS NOT NULL GROUP BY {factor}"""
    for factor in ("carrier", "origin", "dest", "dofw", "crsdephour")
)

ROUTE_DELAY_PROFILE = f"""
SELECT origin, dest, count(*) AS n_flights, count(DISTINCT carrier) AS n_carriers, avg({DELAY}) AS avg_depdelay,
       stddev_samp({DELAY}) AS stddev_depdelay, max({DELAY}) AS max_depdelay,
       avg(arrdelay) FILTER (NOT isnan(arrdelay)) AS avg_arrdelay, count(*) FILTER ({DELAY} > 40) AS n_late
FROM {ALL_FLIGHTS} GROUP BY ALL
"""

CARRIER_DELAY_SHIFT = f"""
SELECT carrier, count(*) FILTER (data_set = 'train') AS n_train, count(*) FILTER (data_set = 'test') AS n_test,
       avg({LABEL}) FILTER (data_set = 'train') AS rate_train, avg({LABEL}) FILTER (data_set = 'test') AS rate_test,
       avg(depdelay) FILTER (data_set = 'train') AS avg_train, avg(depdelay) FILTER (data_set = 'test') AS avg_test
FROM {ALL_FLIGHTS} WHERE {LABEL} IS NOT NULL GROUP BY ALL
"""

DELAY_RECOVERY_BY_CARRIER = f"""
SELECT carrier, count(*) AS n_delayed, count(*) FILTER (arrdelay < 40) AS n_recovered,
       avg(depdelay - arrdelay) AS avg_minutes_gained
FROM {ALL_FLIGHTS} WHERE {DELAY} >= 40 AND NOT isnan(arrdelay) GROUP BY ALL
"""
