"""Helpers for writing test tables, querying them with DuckDB, and comparing rows."""

import math
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelrank.sources.tables import SCHEMAS


def on(*fixture_names: str):
    """Parametrize a test over the named fixtures, passing each as ``folder``."""
    return pytest.mark.parametrize("folder", fixture_names, indirect=True)


def write_tables(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        records = [dict(zip(schema.names, row, strict=True)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def number_lines(file_name: str, lines: Iterable) -> list[tuple]:
    return [(file_name, line_no, line) for line_no, line in enumerate(lines, start=1)]


def run_sql(folder: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the folder's tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def run_sql_to_pandas(folder: str, statement: str) -> pd.DataFrame:
    columns, rows = run_sql(folder, statement)
    return pd.DataFrame(rows, columns=columns)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    columns = (column.to_pylist() for column in df.toArrow().columns)
    return sorted(zip(*columns), key=_sort_key)


def assert_rows_equal(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, comparing floats and float lists within ``tolerance``."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _sort_key(row: tuple) -> tuple:
    def round_if_float(value):
        return round(value, 6) if isinstance(value, float) else value

    return tuple(
        (0, 0) if value is None else (1, round_if_float(value)) for value in row
    )


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (tuple, list)):
        return all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
