"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordertide.definitions import load_sql, expand_sql_fragments
from ordertide.sources.inputs import SCHEMAS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def query_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    """Expand ``{name}`` placeholders to their SQL fragments, run the query and return a pandas DataFrame."""
    return run_sql(data_dir, expand_sql_fragments(sql)).to_pandas()


def expected_result(data_dir: str, job_name: str) -> pd.DataFrame:
    """Compute a batch job's expected output from its SQL definition."""
    return run_sql(data_dir, load_sql("plans", job_name)).to_pandas()


def create_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a JVM-backed DataFrame via Arrow, so that reading it starts no Python tasks."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, SCHEMAS[table_name]), path)


def _to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def with_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, forcing a retry by failing each task's first attempt after it emits all its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def submit_jobs(
    jobs: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, Future[pa.Table]]:
    """Run independent jobs concurrently. A job's exception is raised in the test that requests its result."""
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(lambda job=job: job().toArrow())
            for name, job in jobs.items()
        }


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def six_month_horizon(last_date: date) -> list[date]:
    return list(
        pd.date_range(
            last_date, pd.Timestamp(last_date) + pd.DateOffset(months=6)
        ).date[1:]
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    non_float_columns = [
        field.name for field in expected.schema if not pa.types.is_floating(field.type)
    ]
    actual, expected = (
        table.sort_by([(name, "ascending") for name in non_float_columns])
        for table in (actual, expected)
    )
    for name in expected.schema.names:
        if name in non_float_columns:
            assert actual[name].equals(expected[name]), f"{name} differs"
        else:
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-11, atol=1e-10, err_msg=name
            )
