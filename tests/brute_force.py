"""Plain Python reference implementations of the library's computations, written for clarity rather than speed."""

import csv
import hashlib
import json
import math
import re
from collections import defaultdict
from datetime import datetime

import numpy as np

from aerolens.plans.common_sql import CATEGORICAL_COLUMNS, FIELDS, NUMERIC_COLUMNS


def parse_json_line(line: str) -> tuple[str, list[str], dict]:
    """Parse one JSON line into its status, invalid field names and flight record."""
    flight = dict.fromkeys(FIELDS.split(", "))
    if not line.strip():
        return "blank", [], flight
    try:
        record = json.loads(line)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return "unreadable", [], flight
    invalid_fields = []
    for column in flight:
        json_key = "dofW" if column == "dofw" else column
        value = record.get(json_key)
        if value is None:
            continue
        if column in ("_id", "carrier", "origin", "dest"):
            flight[column] = (
                value
                if isinstance(value, str)
                else json.dumps(value, separators=(",", ":"))
            )
        elif column in ("dofw", "crsdephour"):
            flight[column] = (
                value if type(value) is int and -(2**31) <= value < 2**31 else None
            )
        else:
            flight[column] = float(value) if type(value) in (int, float) else None
        if flight[column] is None:
            invalid_fields.append(json_key)
    return "bad_field" if invalid_fields else "ok", sorted(invalid_fields), flight


def parse_csv_fields(line: str, n_columns: int) -> tuple[int, list[str | None]]:
    fields = next(csv.reader([line]))
    return len(fields), [
        field or None for field in (fields + [""] * n_columns)[:n_columns]
    ]


def to_bigint(text: str | None) -> int | None:
    return (
        int(text)
        if text and re.fullmatch(r"[+-]?[0-9]+", text) and -(2**63) <= int(text) < 2**63
        else None
    )


def to_time(text: str | None) -> datetime | None:
    if not text or not re.fullmatch(
        r"\d{4}-\d\d-\d\d (?!24)\d\d:\d\d:\d\d(\.\d{1,6})?", text, re.ASCII
    ):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def expected_join_outcomes(
    photos: list[dict], times: list[dict], patience: int, last_batch: int
) -> list[tuple]:
    """Return the join outcomes when each row waits up to ``patience`` batches after its own ``batch`` for a match."""
    outcomes = []
    for side, rows, other_rows in (("photos", photos, times), ("times", times, photos)):
        other_rows_by_id = defaultdict(list)
        for other in other_rows:
            other_rows_by_id[other["photo_id"]].append(other)
        for row in rows:
            join_key, values = row["photo_id"], (
                row.get("created_dt"),
                row.get("likes"),
            )
            matches = [
                other
                for other in other_rows_by_id[join_key]
                if abs(other["batch"] - row["batch"]) <= patience
            ]
            if not join_key:
                outcomes.append(("no_id", side, join_key, *values))
            elif not matches:
                outcomes.append(
                    (
                        (
                            "waiting"
                            if row["batch"] + patience > last_batch
                            else "overdue"
                        ),
                        side,
                        join_key,
                        *values,
                    )
                )
            elif side == "photos":
                outcomes += [
                    ("joined", "both", join_key, time_row["created_dt"], row["likes"])
                    for time_row in matches
                ]
    return outcomes


def id_hash(flight: dict) -> int:
    return int(hashlib.md5((flight["_id"] or "").encode()).hexdigest()[:8], 16)


def label(flight: dict) -> float | None:
    delay = flight["depdelay"]
    return float(delay >= 40) if delay is not None and delay >= 0 else None


def has_numbers(flight: dict) -> bool:
    return all(
        flight[column] is not None and not math.isnan(flight[column])
        for column in NUMERIC_COLUMNS
    )


def filter_usable(flights: list[dict]) -> list[dict]:
    return [
        flight
        for flight in flights
        if label(flight) is not None and has_numbers(flight)
    ]


def downsample_by_id(flights: list[dict]) -> list[dict]:
    return [
        flight
        for flight in filter_usable(flights)
        if label(flight) or id_hash(flight) % 10000 < 2900
    ]


def feature_value(flight: dict, feature: str) -> float:
    if feature in NUMERIC_COLUMNS:
        return flight[feature]
    column, value = feature.split("_encoded_", 1)
    return float(flight[column] is not None and str(flight[column]) == value)


def feature_names(flights: list[dict]) -> list[str]:
    one_hot_names = {
        f"{column}_encoded_{row[column]}"
        for row in flights
        for column in CATEGORICAL_COLUMNS
        if row[column] is not None
    }
    return sorted({*one_hot_names, *NUMERIC_COLUMNS})


def grow_reference_tree(flights: list[dict], max_depth: int) -> dict[str, tuple]:
    """Fit a tree by exhaustive split search, returning ``(feature, threshold, n_on_time, n_delayed)`` by node path."""
    columns = {
        name: np.array([feature_value(flight, name) for flight in flights])
        for name in feature_names(flights)
    }
    labels = np.array([label(flight) for flight in flights])
    tree = {}

    def weighted_gini(y: np.ndarray) -> float:
        return 2 * y.sum() * (1 - y.mean())

    def grow_node(path: str, indices: np.ndarray) -> None:
        node_labels, candidates = labels[indices], []
        for name, column in columns.items() if len(path) < max_depth else ():
            values = column[indices]
            distinct = np.unique(values)
            for threshold in (distinct[:-1] + distinct[1:]) / 2:
                left = values <= threshold
                candidates.append(
                    (
                        (
                            weighted_gini(node_labels[left])
                            + weighted_gini(node_labels[~left])
                        )
                        / len(indices),
                        name,
                        float(threshold),
                    )
                )
        feature = threshold = None
        if (
            candidates
            and weighted_gini(node_labels) / len(indices) - min(candidates)[0] > 1e-12
        ):
            min_impurity = min(candidates)[0]
            feature, threshold = min(
                candidate[1:]
                for candidate in candidates
                if candidate[0] <= min_impurity + 1e-12
            )
            grow_node(path + "L", indices[columns[feature][indices] <= threshold])
            grow_node(path + "R", indices[columns[feature][indices] > threshold])
        tree[path] = (
            feature,
            threshold,
            int(len(indices) - node_labels.sum()),
            int(node_labels.sum()),
        )

    grow_node("", np.arange(len(flights)))
    return tree


def predict_delay_probability(tree: dict[str, tuple], flight: dict) -> float:
    path = ""
    while tree[path][0] is not None:
        path += "L" if feature_value(flight, tree[path][0]) <= tree[path][1] else "R"
    return tree[path][3] / max(1, tree[path][2] + tree[path][3])


def predict(tree: dict[str, tuple], flight: dict) -> float:
    return float(predict_delay_probability(tree, flight) > 0.5)


def matches_rule(flight: dict, rule: str) -> bool:
    conditions = [condition.rsplit(" ", 2) for condition in rule.split(" AND ") if rule]
    return all(
        (feature_value(flight, name) <= float(threshold)) == (op == "<=")
        for name, op, threshold in conditions
    )


def weighted_f1(pairs: list[tuple[float, float]]) -> float | None:
    """Compute the support-weighted F1 score from ``(label, prediction)`` pairs."""
    total = 0.0
    for class_label in (0.0, 1.0):
        n_actual, n_predicted = (
            sum(pair[index] == class_label for pair in pairs) for index in (0, 1)
        )
        total += (
            n_actual
            * 2
            * pairs.count((class_label, class_label))
            / max(1, n_actual + n_predicted)
        )
    return total / len(pairs) if pairs else None


def mean_recall(pairs: list[tuple[float, float]]) -> float:
    return (
        sum(
            pairs.count((class_label, class_label))
            / sum(pair[0] == class_label for pair in pairs)
            for class_label in (0.0, 1.0)
        )
        / 2
    )
