"""Test helpers for writing small tables, reading them without Spark, and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aerolens.sources.tables import SCHEMAS, table_path
from aerolens.trees.nodes import Node


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[dict]]) -> str:
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        write_rows(Path(table_path(str(data_dir), name)), rows, SCHEMAS[name])
    return str(data_dir)


def write_rows(path: Path, rows: Sequence[dict], schema: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema))),
        path,
    )


def write_lines(path: Path, lines: Iterable[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def build_distance_tree(first_mile: int = 0, miles: int = 8192) -> Node:
    """Build a full binary tree with one leaf per mile of ``dist`` that predicts a delay for every third mile."""
    if miles == 1:
        return Node.leaf(1, 3 * (first_mile % 3 == 0))
    midpoint = first_mile + miles // 2
    left = build_distance_tree(first_mile, miles // 2)
    right = build_distance_tree(midpoint, miles // 2)
    return Node(
        0,
        miles,
        left.n_delayed + right.n_delayed,
        0.0,
        "dist",
        midpoint - 0.5,
        (left, right),
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for table in Path(data_dir).glob("*.parquet"):
            if table.stem in sql:
                connection.execute(
                    f"CREATE VIEW {table.stem} AS SELECT * FROM '{table}'"
                )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert result.columns == columns, f"{result.columns} != {columns}"
    assert_same_rows(result, rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal as multisets. Floats must match to nine digits, and NaN equals NaN."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, wanted {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, wanted {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.7g}" if isinstance(value, float) else repr(value)
        for value in row
    ]


def _values_match(found, wanted) -> bool:
    if isinstance(found, list | tuple) and isinstance(wanted, list | tuple):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
