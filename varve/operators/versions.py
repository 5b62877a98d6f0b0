"""Build SCD Type 2 histories, with one row per key and validity period.

A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive). Inputs have at most one row per key
and timestamp, so a per-key window is bounded by the number of timestamps. With `clustered`, the shuffle for
that window is range-partitioned by key, so the result can be written to files with non-overlapping ranges.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.columns import (
    END_REASON,
    INGEST_TIME,
    IS_CURRENT,
    NEXT_LOAD,
    SHA_KEY,
    VALID_FROM,
    VALID_TO,
)
from varve.functions.dates import timestamp_literal
from varve.operators.ranking import with_lag_and_lead

UPDATED = "updated"
DELETED = "deleted"

OPEN_VALID_TO = datetime(9999, 12, 31, 23, 59, 59, tzinfo=UTC)


def merge_snapshots(
    current: DataFrame | None,
    snapshots: DataFrame,
    keys: Sequence[str],
    loads: DataFrame | None,
    clustered: bool = False,
    rehash: Column | None = None,
) -> DataFrame:
    """Merge snapshots with row hashes, oldest first, into the current versions of a history.

    `snapshots` must have one row per key and load, all newer than `current`. A changed `sha_key` closes a version
    and opens a new one. If `loads` is given (from `build_load_sequence`, including empty loads), a key missing
    from a load also has its version closed. Otherwise, missing keys are not treated as deletes.

    Hashes are incompressible and usually larger than the rest of the row. If `rehash` is given (an expression that
    computes `sha_key` from the other columns), the hash is dropped for the shuffle and sort, then recomputed.

    Returns the rows that replace `current`. Open versions end at `OPEN_VALID_TO`; closed ones have an `end_reason`.
    """
    df = snapshots
    if loads is not None:
        df = df.join(loads.select(INGEST_TIME, NEXT_LOAD), INGEST_TIME)
        if current is not None:
            current = current.withColumn(
                NEXT_LOAD, loads.select(F.min(INGEST_TIME)).scalar()
            )
    df = _union_with_stored(current, df.withColumnRenamed(INGEST_TIME, VALID_FROM))
    if rehash is not None:
        without_hash = df.drop(SHA_KEY)
        shuffled = (
            without_hash.repartitionByRange(*keys)
            if clustered
            else without_hash.repartition(*keys)
        )
        df = shuffled.sortWithinPartitions(*keys, VALID_FROM).withColumn(
            SHA_KEY, rehash
        )
    elif clustered:
        df = df.repartitionByRange(*keys)
    versions = _collapse_runs(df, keys, F.col(SHA_KEY))
    return versions.select(
        *snapshots.drop(INGEST_TIME).columns,
        VALID_FROM,
        F.coalesce(VALID_TO, timestamp_literal(OPEN_VALID_TO)).alias(VALID_TO),
        F.col(VALID_TO).isNull().alias(IS_CURRENT),
        F.when(F.col("_followed"), UPDATED)
        .when(F.col(VALID_TO).isNotNull(), DELETED)
        .alias(END_REASON),
    )


def apply_changes(
    open_versions: DataFrame | None,
    changes: DataFrame,
    keys: Sequence[str],
    sequence_col: str = INGEST_TIME,
    tracked: Sequence[str] | None = None,
    deletes: Column | None = None,
    omitted: Sequence[str] = (),
    continuous: bool = False,
    clustered: bool = False,
) -> DataFrame:
    """Apply upserts in `sequence_col` order to the open versions of a history.

    `changes` must have one row per key and timestamp, all newer than the data `open_versions` was built from.
    Only a change in a `tracked` column (by default, any non-key column) opens a version; other columns are
    updated in place. Rows matching `deletes` close a version without opening a new one. `omitted` columns
    are excluded from the history. Set `continuous` if changes do not arrive in discrete loads, so a key may
    have an unbounded number of timestamps. Each key's rows are then also partitioned by time.

    Returns the rows that replace `open_versions`. Open versions have a null `valid_to`.
    """
    columns = changes.drop(sequence_col, *omitted).columns
    is_deleted = F.lit(False) if deletes is None else deletes.eqNullSafe(True)
    df = changes.select(
        *columns, F.col(sequence_col).alias(VALID_FROM), is_deleted.alias("_deleted")
    )
    if open_versions is not None:
        open_versions = open_versions.withColumn("_deleted", F.lit(False))
    if tracked is None:
        tracked = [name for name in columns if name not in keys]
    df = _union_with_stored(open_versions, df)
    df = df.repartitionByRange(*keys) if clustered and not continuous else df
    runs = _collapse_runs(df, keys, F.struct("_deleted", *tracked), by_hour=continuous)
    versions = runs.filter(~F.col("_deleted")).select(*columns, VALID_FROM, VALID_TO)
    return (
        versions.repartitionByRange(*keys, VALID_FROM)
        if clustered and continuous
        else versions
    )


def _union_with_stored(stored: DataFrame | None, df: DataFrame) -> DataFrame:
    return df if stored is None else df.unionByName(stored.select(df.columns))


def _collapse_runs(
    df: DataFrame, keys: Sequence[str], state: Column, by_hour: bool = False
) -> DataFrame:
    """Collapse each run of equal `state` into its last row, with the run's start and end (null if still open).

    A row is valid until its `next_load` if that column exists, otherwise until the key's next row. `_followed`
    is true if another version starts exactly when this one ends.
    """
    start = F.col(VALID_FROM)
    prev_row = F.col("_previous")
    next_row = F.col("_next")
    if NEXT_LOAD in df.columns:
        extra_cols = [NEXT_LOAD]
        prev_end = prev_row[NEXT_LOAD]
        end = F.col(NEXT_LOAD)
    else:
        extra_cols = []
        prev_end = start
        end = next_row[VALID_FROM]
    is_prev_adjacent = prev_row.isNotNull() & prev_end.eqNullSafe(start)
    is_next_adjacent = next_row.isNotNull() & end.eqNullSafe(next_row[VALID_FROM])
    boundaries = (
        with_lag_and_lead(
            df,
            keys,
            VALID_FROM,
            F.struct(start, state.alias("state"), *extra_cols),
            by_hour,
        )
        .withColumns(
            {
                VALID_TO: end,
                "_followed": is_next_adjacent,
                "_opens": ~(is_prev_adjacent & state.eqNullSafe(prev_row["state"])),
                "_closes": ~(is_next_adjacent & state.eqNullSafe(next_row["state"])),
            }
        )
        .filter("_opens OR _closes")
    )
    run_start = F.when(F.col("_opens"), start).otherwise(prev_row[VALID_FROM])
    paired_boundaries = with_lag_and_lead(
        boundaries, keys, VALID_FROM, F.struct(start), by_hour
    )
    return paired_boundaries.withColumn(VALID_FROM, run_start).filter("_closes")
