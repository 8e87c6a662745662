"""DuckDB reference queries for :mod:`aerolens.plans.saved_trees`."""

from aerolens.plans.common_sql import (
    HAS_NUMERIC_FEATURES,
    SCORED,
    SCORED_BY_LATEST_MODEL,
)

_WITH_PATHS = """
WITH RECURSIVE paths AS (
    SELECT *, '' AS path, []::VARCHAR[] AS conditions FROM saved_trees WHERE node_no = 0
    UNION ALL
    SELECT n.*, path || if(n.node_no = p.left_child, 'L', 'R'),
           list_append(conditions, p.feature || if(n.node_no = p.left_child, ' <= ', ' > ')
                                   || p.threshold::DECIMAL(38, 1))
    FROM paths p JOIN saved_trees n ON n.model_id = p.model_id AND n.node_no IN (p.left_child, p.right_child))
"""

SAVED_TREE_RULES = f"""
{_WITH_PATHS}
SELECT model_id, node_no AS leaf_no, coalesce(array_to_string(conditions, ' AND '), '') AS rule,
       len(conditions)::INT AS n_conditions, prediction, n_on_time + n_delayed AS n_rows,
       n_delayed / n_rows AS p_delayed
FROM paths WHERE left_child < 0
"""

SAVED_TREE_TEXT = f"""
{_WITH_PATHS}
SELECT model_id, (row_number() OVER (PARTITION BY model_id ORDER BY path, part))::INT AS line_no, line_text
FROM (SELECT model_id, path, 0 AS part,
             repeat(' ', len(path) + 1) || if(path LIKE '%L', 'If (', 'Else (') || conditions[-1] || ')' AS line_text
      FROM paths WHERE path <> ''
      UNION ALL
      SELECT model_id, path, 1, repeat(' ', len(path) + 2) || 'Predict: ' || prediction
      FROM paths WHERE left_child < 0)
"""

SAVED_TREE_IMPORTANCE = """
WITH nodes AS (SELECT *, 2::DOUBLE * n_on_time * n_delayed / (n_on_time + n_delayed) AS cost FROM saved_trees),
splits AS (
    SELECT n.model_id, n.feature, n.cost - l.cost - r.cost AS decrease
    FROM nodes n JOIN nodes l ON (l.model_id, l.node_no) = (n.model_id, n.left_child)
                 JOIN nodes r ON (r.model_id, r.node_no) = (n.model_id, n.right_child))
SELECT model_id, feature, count(*) AS n_splits,
       sum(decrease) / sum(sum(decrease)) OVER (PARTITION BY model_id) AS importance
FROM splits GROUP BY model_id, feature
"""

SAVED_TREE_SCORING = f"""
SELECT _id, leaf_no, prediction, p_delayed FROM {SCORED_BY_LATEST_MODEL}
UNION ALL SELECT _id, NULL, NULL, NULL FROM flights_test WHERE NOT {HAS_NUMERIC_FEATURES}
"""

SAVED_TREE_ERRORS_BY_SEGMENT = f"""
SELECT carrier, origin, count(*) AS n_flights, count(*) FILTER (label > prediction) AS n_missed,
       count(*) FILTER (label < prediction) AS n_false_alarms, avg((label = prediction)::INT) AS accuracy
FROM {SCORED_BY_LATEST_MODEL} WHERE label IS NOT NULL GROUP BY ALL
"""

_WITH_COUNTED = f"""
WITH counted AS (SELECT * FROM {SCORED} WHERE label IS NOT NULL),
models AS (SELECT DISTINCT model_id FROM saved_trees),
classes AS (SELECT model_id, unnest([0, 1])::DOUBLE AS label FROM models)
"""

SAVED_TREE_CONFUSION = f"""
{_WITH_COUNTED}
SELECT model_id, label, prediction, count(flight) AS n
FROM (SELECT *, unnest([0, 1])::DOUBLE AS prediction FROM classes)
LEFT JOIN counted USING (model_id, label, prediction) GROUP BY ALL
"""

SAVED_TREE_CLASS_METRICS = f"""
{_WITH_COUNTED}
SELECT *, coalesce(n_correct / nullif(n_predicted, 0), 0) AS class_precision,
       coalesce(n_correct / nullif(n_actual, 0), 0) AS class_recall,
       coalesce(2 * n_correct / nullif(n_actual + n_predicted, 0), 0) AS class_f1
FROM (SELECT model_id, c.label, count(*) FILTER (f.label = c.label) AS n_actual,
             count(*) FILTER (prediction = c.label) AS n_predicted,
             count(*) FILTER (f.label = c.label AND prediction = c.label) AS n_correct
      FROM classes c LEFT JOIN counted f USING (model_id) GROUP BY model_id, c.label)
"""

SAVED_TREE_SELECTION = f"""
SELECT *, row_number() OVER (ORDER BY weighted_f1 DESC, model_id) = 1 AS is_best
FROM (SELECT model_id, sum(n_actual)::BIGINT AS n_flights, sum(n_correct) / nullif(sum(n_actual), 0) AS accuracy,
             sum(n_actual * class_f1) / nullif(sum(n_actual), 0) AS weighted_f1
      FROM ({SAVED_TREE_CLASS_METRICS}) GROUP BY model_id)
"""

SAVED_TREE_ROC_AREA = f"""
{_WITH_COUNTED},
ranked AS (
    SELECT model_id, label, rank() OVER (PARTITION BY model_id ORDER BY p_delayed)
                            + (count(*) OVER (PARTITION BY model_id, p_delayed) - 1) / 2 AS mid_rank
    FROM counted)
SELECT model_id, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       (sum(mid_rank * label) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS roc_area
FROM models LEFT JOIN ranked USING (model_id) GROUP BY model_id
"""

SAVED_TREE_RULE_COVERAGE = f"""
{_WITH_COUNTED}
SELECT model_id, leaf_no, count(label) AS n_flights, count(*) FILTER (label = 1) AS n_positive,
       avg(label) AS holdout_rate, avg(label) / nullif((SELECT avg(label) FROM counted), 0) AS lift
FROM (SELECT model_id, node_no AS leaf_no FROM saved_trees WHERE left_child < 0)
LEFT JOIN counted USING (model_id, leaf_no) GROUP BY model_id, leaf_no
"""

SAVED_TREE_ALERT_CUTOFFS = f"""
{_WITH_COUNTED},
cutoffs AS (SELECT DISTINCT model_id, n_delayed / (n_on_time + n_delayed) AS cutoff FROM saved_trees
            WHERE left_child < 0),
scores AS (SELECT model_id, p_delayed, label, count(*) AS n FROM counted GROUP BY ALL),
outcomes AS (
    SELECT model_id, cutoff,
           sum(if(label = 1 AND p_delayed >= cutoff, n, 0))::BIGINT AS tp,
           sum(if(label = 0 AND p_delayed >= cutoff, n, 0))::BIGINT AS fp,
           sum(if(label = 1 AND p_delayed < cutoff, n, 0))::BIGINT AS fn,
           sum(if(label = 0 AND p_delayed < cutoff, n, 0))::BIGINT AS tn
    FROM cutoffs LEFT JOIN scores USING (model_id) GROUP BY ALL)
SELECT *, tp / nullif(tp + fp, 0) AS alert_precision, tp / nullif(tp + fn, 0) AS alert_recall,
       ((tp + fn) * 2 * tp / greatest(2 * tp + fp + fn, 1) + (tn + fp) * 2 * tn / greatest(2 * tn + fp + fn, 1))
       / nullif(tp + fp + fn + tn, 0) AS weighted_f1
FROM outcomes
"""

SAVED_TREE_CALIBRATION = f"""
SELECT model_id, len([tenth FOR tenth IN range(1, 10) IF p_delayed >= tenth / 10])::INT AS score_band,
       count(*) AS n_flights, avg(p_delayed) AS expected_rate, avg(label) AS observed_rate
FROM {SCORED} WHERE label IS NOT NULL GROUP BY ALL
"""
