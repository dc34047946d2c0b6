"""Helpers for comparing query results and writing small test datasets."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tallyforge.sources.filesystem import Folder
from tallyforge.sources.schemas import TABLES
from tallyforge.sources.tables import table_path


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(table_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection.sql(sql)


def write_rows(
    path: Path | str, table_name: str, rows: Iterable[dict | Sequence]
) -> str:
    """Write rows (tuples in schema order, or dicts that may omit columns) to one Parquet file."""
    schema = TABLES[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)
    return str(path)


def write_tables(folder: Path, **tables: Iterable[dict | Sequence]) -> str:
    """Write each table to ``folder`` as Parquet and return the folder path."""
    for name, rows in tables.items():
        write_rows(table_path(folder, name), name, rows)
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a table as dicts."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def make_document_line(doc_id: object, text: str) -> str:
    """Build a well-formed ``<doc>`` input line."""
    return f'<doc id="{doc_id}" url="https://pages.example/{doc_id}" title="Title">{text}</doc>'


def stop_before_publishing():
    """Return a context manager that fails table writes after writing data but before commit."""
    return mock.patch.object(
        Folder, "publish_text", side_effect=InterruptedError("stopped")
    )


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of ``df``."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows of ``df`` as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, tolerating float error from summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB result of ``sql``."""
    expected = run_sql(sql, data_dir)
    assert sorted(df.columns) == sorted(expected.columns)
    expected_reordered = expected.project(", ".join(f'"{name}"' for name in df.columns))
    assert_same_rows(df.collect(), expected_reordered.fetchall())


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return type(left) is type(right) and left == right


def _sort_key(row: tuple) -> list:
    """Return a sort key with floats last, so rounding errors rarely affect row order."""
    exact_values = [
        value for value in row if value is not None and not isinstance(value, float)
    ]
    float_values = [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]
    return [[value is None for value in row], exact_values, float_values]
