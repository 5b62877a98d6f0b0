"""Point-in-time queries, integrity checks and temporal joins for SCD Type 2 histories."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.columns import IS_CURRENT, SHA_KEY, VALID_FROM, VALID_TO
from varve.functions.dates import timestamp_literal

_PERIOD_COLUMNS = (VALID_FROM, VALID_TO, IS_CURRENT)


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the versions valid at `timestamp`. Open versions may have a far-future or null `valid_to`."""
    as_of_time = timestamp_literal(timestamp)
    return history.filter(
        (F.col(VALID_FROM) <= as_of_time)
        & ((F.col(VALID_TO) > as_of_time) | F.col(VALID_TO).isNull())
    )


def as_of_each_load(history: DataFrame, loads: DataFrame, time_col: str) -> DataFrame:
    """Return one row per version and distinct load time at which it was valid, with that time in `time_col`.

    Load times are collected into one array (eight bytes per load) to avoid joining or shuffling the history.
    """
    load_times = (
        loads.select(time_col).distinct().agg(F.collect_list(time_col)).scalar()
    )
    start, end = F.col(VALID_FROM), F.col(VALID_TO)
    valid_times = F.filter(
        "_moments",
        lambda load_time: (start <= load_time) & (end.isNull() | (load_time < end)),
    )
    return history.withColumn("_moments", load_times).select(
        *history.columns, F.explode(valid_times).alias(time_col)
    )


def find_deleted_keys(
    history: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return keys that have no current version, with their latest `columns` values, `first_seen` and `deleted_at`."""
    last_version = F.max(F.struct(VALID_TO, IS_CURRENT, *columns))
    return (
        history.groupBy(*keys)
        .agg(F.min(VALID_FROM).alias("first_seen"), last_version.alias("_last"))
        .select(*keys, "first_seen", "_last.*")
        .filter(~F.col(IS_CURRENT))
        .select(*keys, *columns, "first_seen", F.col(VALID_TO).alias("deleted_at"))
    )


def check_history_integrity(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row counting `keys`, `versions`, `comebacks` (versions after a gap) and three integrity violations.

    A version is `overlapping` if it starts before an earlier one ends (e.g. a second current version),
    `empty` if it does not end after it starts, and `redundant` if it follows one with the same hash without a gap.
    """
    start, end = F.col(VALID_FROM), F.col(VALID_TO)
    window = Window.partitionBy(*keys).orderBy(start, end)
    max_prior_end = F.col("_covered_until")
    annotated = history.withColumn(SHA_KEY, _pack_digest(F.col(SHA_KEY))).withColumns(
        {
            "_covered_until": F.max(end).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "_repeats": F.lag(SHA_KEY).over(window) == F.col(SHA_KEY),
        }
    )
    return annotated.agg(
        F.count_if(max_prior_end.isNull()).alias("keys"),
        F.count("*").alias("versions"),
        F.count_if(start > max_prior_end).alias("comebacks"),
        F.count_if(start < max_prior_end).alias("overlapping"),
        F.count_if(end <= start).alias("empty"),
        F.count_if((start == max_prior_end) & F.col("_repeats")).alias("redundant"),
    )


def _pack_digest(digest: Column) -> Column:
    """Encode a digest as binary, preserving equality. Lowercase hex digests shrink to about half their size."""
    is_hex = digest.rlike(r"\A[0-9a-f]*\z") & (F.octet_length(digest) % 2 == 0)
    as_bytes = F.concat(F.lit(b"x"), F.unhex(digest))
    as_text = F.concat(F.lit(b"t"), digest.cast("binary"))
    return F.when(is_hex, as_bytes).otherwise(as_text)


def temporal_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join two histories on `keys`, returning one row per pair of versions with overlapping validity periods.

    Every overlap begins at the start of one of its two versions. Ordering both sides by `valid_from` and
    forward-filling each side's latest version therefore finds all overlaps without a per-key Cartesian product.
    """

    def pack_versions(history, side):
        version = F.struct(*history.drop(*keys).columns)
        return history.select(
            *keys, VALID_FROM, F.lit(side).alias("_side"), version.alias(side)
        )

    window = (
        Window.partitionBy(*keys)
        .orderBy(VALID_FROM, "_side")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = (
        pack_versions(left, "_left")
        .unionByName(pack_versions(right, "_right"), allowMissingColumns=True)
        .withColumns(
            {
                side: F.last(side, ignorenulls=True).over(window)
                for side in ("_left", "_right")
            }
        )
    )
    left_version = F.col("_left")
    right_version = F.col("_right")
    start = F.col(VALID_FROM)
    return forward_filled.filter(
        (start < left_version[VALID_TO]) & (start < right_version[VALID_TO])
    ).select(
        *keys,
        *(
            left_version[name].alias(name)
            for name in left.drop(*keys, *_PERIOD_COLUMNS).columns
        ),
        *(
            right_version[name].alias(name)
            for name in right.drop(*keys, *_PERIOD_COLUMNS).columns
        ),
        VALID_FROM,
        F.least(left_version[VALID_TO], right_version[VALID_TO]).alias(VALID_TO),
        (left_version[IS_CURRENT] & right_version[IS_CURRENT]).alias(IS_CURRENT),
    )
