"""Test helpers for building small DataFrames and comparing results."""

import datetime
import math
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyard.sources.stored import StoredTable
from tallyard.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")


def table(spark, schema: str, rows) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def records(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        result = connection.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_stored_table(spark, output_dir, table_name: str) -> DataFrame:
    """Read the auxiliary table `table_name` that a job wrote under `output_dir`."""
    return StoredTable(spark, f"{output_dir}/{table_name}").read()


def assert_same_rows(
    actual: DataFrame, expected, rel: float = 1e-9, tolerance: float = 1e-9
):
    """Assert that rows match in any order. Expected rows are tuples, or dicts to also check column names."""
    expected = list(expected)
    if expected and isinstance(expected[0], dict):
        assert actual.columns == list(expected[0])
    actual_rows, expected_rows = (
        sorted(map(_to_python_value, rows), key=_order)
        for rows in (collect_rows(actual), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _close(
            actual_row, expected_row, rel, tolerance
        ), f"\n   got {actual_row}\nwanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _to_python_value(value):
    if isinstance(value, (dict, list, tuple)):
        return tuple(
            map(_to_python_value, value.values() if isinstance(value, dict) else value)
        )
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.UTC).replace(tzinfo=None)
    return value.item() if isinstance(value, np.generic) else value


def _order(value):
    if isinstance(value, tuple):
        return 2, tuple(map(_order, value))
    if value is None or value != value:
        return 0, 0
    return 1, float(f"{value:.10g}") if isinstance(value, float) else value


def _close(a, b, rel: float, tolerance: float) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(
            _close(x, y, rel, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and b is not None:
        return math.isclose(a, b, rel_tol=rel, abs_tol=tolerance) or (a != a and b != b)
    return a == b


@contextmanager
def settings(spark, changed: dict):
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in changed:
            spark.conf.unset(key)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def t_test(a, b) -> tuple[float, float]:
    """Return the pooled t-statistic and its two-sided p-value, computed by integrating Student's t density."""
    a, b = np.array(a, float), np.array(b, float)
    dof = len(a) + len(b) - 2
    pooled_variance = (a.var() * len(a) + b.var() * len(b)) / dof
    t = (a.mean() - b.mean()) / math.sqrt(pooled_variance * (1 / len(a) + 1 / len(b)))
    angles = np.linspace(math.atan(abs(t) / math.sqrt(dof)), math.pi / 2, 400_001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    return float(t), float(
        2 * scale * np.trapezoid(np.cos(angles) ** (dof - 1), angles)
    )


def brute_force_neighbors(query, vectors, ids, k: int) -> list[int]:
    """Return the row indices of the k nearest vectors, breaking ties by lowest ID."""
    squared_distances = ((np.asarray(vectors) - query) ** 2).sum(axis=1).round(8)
    return np.lexsort((ids, squared_distances))[:k].tolist()
