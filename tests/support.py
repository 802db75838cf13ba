"""Helpers for running DuckDB on a dataset and for comparing results."""

import importlib
import inspect
import io
import math
import pkgutil
from contextlib import redirect_stdout

import duckdb
import pytest

import blotter.plans
import blotter.streaming
from blotter.equivalent_sql import equivalent_sql, expand_sql_fragments
from blotter.sources.dataset import TABLE_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def discover_queries():
    """Yield every public batch or streaming function with the signature ``(spark, data_dir)``."""
    for package in (blotter.plans, blotter.streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, func in inspect.getmembers(module, inspect.isfunction):
                is_public = func.__module__ == module_info.name and not name.startswith(
                    "_"
                )
                if is_public and list(inspect.signature(func).parameters) == [
                    "spark",
                    "data_dir",
                ]:
                    yield func


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in the dataset."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def fetch_sql_rows(data_dir, sql):
    """Expand any shared SQL fragments, run the query in DuckDB and return its rows."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(expand_sql_fragments(sql)).fetchall()


def assert_same_rows(actual, expected):
    """Assert that two row collections match in any order, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_loosely, expected_row))
    assert len(actual) == len(expected)


def assert_matches_sql(result_df, query, data_dir):
    """Assert that a DataFrame's columns, types and rows match the query's equivalent SQL."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(equivalent_sql(query))
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert result_df.dtypes == list(zip(relation.columns, types))
        assert_same_rows(result_df.collect(), relation.fetchall())


def get_physical_plan(df):
    """Return a DataFrame's formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _loosely(value):
    if isinstance(value, float):
        return pytest.approx(value, rel=1e-9, abs=1e-12, nan_ok=True)
    return value


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return non_floats, [math.inf if math.isnan(value) else value for value in floats]
