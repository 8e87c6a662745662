"""DuckDB reference queries for :mod:`aerolens.plans.scans`."""

from aerolens.plans.common_sql import FIELDS, PARSED_LINES

FLIGHT_JSON_SCAN = f"SELECT file_name, line_no, status, {FIELDS} FROM {PARSED_LINES}"

PHOTO_INPUT_VALIDATION = """
WITH lines AS (
    SELECT 'photos' AS side, *, string_split(raw_line, ',') AS f, 2 AS id_at, 4 AS width FROM photo_lines
    UNION ALL
    SELECT 'times', *, string_split(raw_line, ','), 1, 2 FROM photo_time_lines)
SELECT side, file_name,
       CASE WHEN raw_line = '' THEN 'blank'
            WHEN f[id_at] = 'PhotoId' THEN 'header'
            WHEN len(f) < width THEN 'short'
            WHEN f[id_at] = '' OR f[width] = '' THEN 'empty_field'
            WHEN len(f) > width THEN 'surplus'
            ELSE 'ok' END AS verdict,
       count(*) AS n_lines, min(line_no) AS first_line
FROM lines GROUP BY ALL
"""

COLLAPSE_WHITESPACE = r"""
SELECT doc_id,
       regexp_replace(regexp_replace(text, '\n[ \t]*\|', ' ', 'g'), '[ \t\n\r\f\v]+', ' ', 'g') AS clean_text
FROM documents
"""
