"""Helpers for building small test DataFrames and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from datetime import date, datetime
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.schemas import TRANSACTIONS


def day(iso_date: str) -> date:
    return date.fromisoformat(iso_date)


def make_df(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def orders(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create transactions from ``(email, type, items, date)`` tuples, with sequential order IDs."""
    records = [
        (
            f"W{index}",
            email,
            transaction_type,
            items,
            None,
            None,
            order_date,
            day(order_date),
        )
        for index, (email, transaction_type, items, order_date) in enumerate(rows)
    ]
    return make_df(spark, TRANSACTIONS, records)


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows in a deterministic order, with timestamps as naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in values
        ]
        for values in (column.to_pylist() for column in table.columns)
    )
    return sorted(zip(*columns), key=_row_sort_key)


def assert_rows_equal(
    df: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` has the expected rows in any order, comparing floats within a tolerance."""
    _assert_values_equal(
        sorted_rows(df), sorted(expected, key=_row_sort_key), tolerance
    )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that column names, types and rows match the DuckDB query, and return the row count."""
    actual = df.toArrow()
    expected = run_duckdb(data_dir, sql)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} is not {_column_types(expected)}"
    _assert_values_equal(sorted_rows(actual), sorted_rows(expected), 1e-9)
    return actual.num_rows


def list_data_files(path: str) -> set[str]:
    """Return the relative paths of data files under ``path``. Every write generates new file names."""
    return {str(file.relative_to(path)) for file in Path(path).rglob("part-*")}


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def rows_read_by_stage(spark: SparkSession, action: Callable[[], object]) -> list[int]:
    """Run ``action`` and return the number of rows each executed stage read from files or cache."""
    context = spark.sparkContext._jsc.sc()
    status_store = context.statusStore()

    def iter_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        newest_first = status_store.stageList(
            [], False, False, no_quantiles, []
        ).iterator()
        while newest_first.hasNext():
            yield newest_first.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    action()
    new_stages = takewhile(lambda stage: stage.stageId() > last_stage_id, iter_stages())
    return [stage.inputRecords() for stage in new_stages if stage.numCompleteTasks()]


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in table.schema
    ]


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-floats, then rounded floats, then exact floats, so rounding error does not reorder rows."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value + 0.0 for value in row if isinstance(value, float)]
    return (
        non_floats,
        [f"{value:.6g}" for value in floats],
        [f"{value:.17e}" for value in floats],
    )


def _assert_values_equal(
    actual: list[tuple], expected: list[tuple], tolerance: float
) -> None:
    def is_equal(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(
                left, right, rel_tol=tolerance, abs_tol=tolerance
            )
        return left == right

    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(is_equal, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
