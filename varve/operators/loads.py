"""Operators for loads: the rows of a table that share one `ingest_time`, identified in Python by epoch microseconds."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varve.columns import INGEST_TIME, LOAD_NO, NEXT_LOAD
from varve.functions.dates import timestamp_literal
from varve.session import materialize


def with_ingest_time(df: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Add a constant `ingest_time` column. Defaults to the current time, evaluated once rather than per action."""
    return df.withColumn(INGEST_TIME, timestamp_literal(load_time or datetime.now(UTC)))


def build_load_sequence(df: DataFrame) -> DataFrame:
    """Return one row per load with its `ingest_time`, 1-based `load_no` and `next_load` timestamp."""
    window = Window.orderBy(INGEST_TIME)
    sequence_cols = {
        LOAD_NO: F.row_number().over(window).cast("bigint"),
        NEXT_LOAD: F.lead(INGEST_TIME).over(window),
    }
    return df.select(INGEST_TIME).distinct().withColumns(sequence_cols)


def materialize_load_sequence(df: DataFrame) -> DataFrame:
    """Materialize the load sequence of a large table so that Spark has size statistics for join planning."""
    return materialize(build_load_sequence(df))


def filter_from_load(
    df: DataFrame, first_load: int | None, time_col: str = INGEST_TIME
) -> DataFrame:
    """Return rows at or after `first_load`, or all rows if it is None. The filter is pushed down to the scan."""
    return (
        df
        if first_load is None
        else df.filter(F.col(time_col) >= timestamp_literal(first_load))
    )


def get_load_time_range(
    df: DataFrame, time_col: str = INGEST_TIME
) -> tuple[int | None, int | None]:
    """Return the earliest and latest load times, or (None, None) if the DataFrame is empty."""
    return tuple(
        df.agg(F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))).first()
    )


def filter_latest_load(df: DataFrame) -> DataFrame:
    """Return the rows of the latest load. Spark pushes the scalar subquery's result down to the scan."""
    return df.filter(F.col(INGEST_TIME) == df.select(F.max(INGEST_TIME)).scalar())


def count_new_rows_per_load(available: DataFrame, applied: DataFrame) -> DataFrame:
    """Count the rows each load has `gained` since it was applied. Both inputs need `ingest_time` and `row_count`."""
    negated_counts = applied.select(INGEST_TIME, -F.col("row_count"))
    counts = available.select(INGEST_TIME, "row_count").union(negated_counts)
    return counts.groupBy(INGEST_TIME).agg(F.sum("row_count").alias("gained"))


def find_first_pending_load(available: DataFrame, applied: DataFrame) -> int | None:
    """Return the first load that is new, out of order or has late rows. It and all later loads must be applied."""
    load_time = F.unix_micros(INGEST_TIME)
    row_delta = F.col("gained")
    agg_exprs = F.min(F.when(row_delta > 0, load_time)), F.max(
        F.when(row_delta < 0, load_time)
    )
    first_pending, last_incomplete = (
        count_new_rows_per_load(available, applied).agg(*agg_exprs).first()
    )
    if (
        first_pending is not None
        and last_incomplete is not None
        and last_incomplete > first_pending
    ):
        raise ValueError(
            "rows arrived late, but the source no longer holds the loads to redo after them"
        )
    return first_pending
