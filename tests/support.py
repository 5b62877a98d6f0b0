"""Test helpers for writing source rows, querying them with DuckDB, and comparing results."""

import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from varve.domain.entities import ACCOUNTS, Entity
from varve.session import create_literal_df
from varve.sources.tables import Table

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "float": pa.float32(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class SimulatedFailure(Exception):
    """Raised to simulate a job failure."""


def day(number: int) -> datetime:
    """Return the synthetic load timestamp for the given day offset."""
    return datetime(2026, 1, 1, 2, 30, 0, 123456, tzinfo=UTC) + timedelta(days=number)


def day_to_micros(number: int) -> int:
    return (day(number) - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)


def make_account_row(account_id: int | None, load_day: int, **values) -> tuple:
    """Build an account table row. The default login and password are dummy test credentials."""
    record = {
        "account_id": account_id,
        "login": "someone",
        "password": "made-up-password",
    } | values
    return (*(record.get(name) for name in ACCOUNTS.columns), day(load_day))


def append_source_rows(
    source_dir: str | Path, entity: Entity, rows: Iterable[tuple]
) -> Path:
    """Append rows to a source table as a new Parquet file. Rows must end with ingest_time if the table has it."""
    fields = [
        (name, ARROW_TYPES[data_type]) for name, data_type in entity.columns.items()
    ]
    schema = pa.schema(
        [*fields, ("ingest_time", ARROW_TYPES["timestamp"])]
        if entity.in_loads
        else fields
    )
    path = Path(source_dir, f"{entity.name}.parquet", f"{uuid.uuid4().hex}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )
    return path


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return create_literal_df(spark, list(rows), schema)


def read_source_rows(source_dir: str, entity: Entity) -> list[tuple]:
    return to_tuples(pq.read_table(f"{source_dir}/{entity.name}.parquet"))


def run_sql(statement: str, source_dir: str) -> pa.Table:
    """Run a DuckDB query against the source tables in `source_dir` and return the result."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(source_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    """Assert that the rows match, ignoring row order. Also compare column names if `expected` has a schema."""
    if not isinstance(expected, list):
        assert actual.columns == expected.schema.names
        expected = to_tuples(expected)
    actual_rows, expected_rows = (
        sorted(rows, key=_sort_key) for rows in (to_tuples(actual), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{value + 0.0:.6e}" if isinstance(value, float) else f"{value is None}{value}"
        for value in row
    ]


def _values_equal(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(ours) and math.isnan(theirs)
        )
    return ours == theirs and isinstance(ours, bool) == isinstance(theirs, bool)


def executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def interrupted_before_publishing(path_end: str) -> Iterator[None]:
    """Inject and expect a job failure after a table's files are written but before they are published."""
    original_publish = Table.publish

    def failing_publish(table, sections, **progress):
        if table.path.endswith(path_end) and (sections or progress):
            raise SimulatedFailure(table.path)
        original_publish(table, sections, **progress)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Table, "publish", failing_publish)
        yield
