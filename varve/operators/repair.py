"""Repair inconsistent SCD Type 2 histories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.columns import IS_CURRENT, SHA_KEY, VALID_FROM, VALID_TO
from varve.functions.dates import timestamp_literal
from varve.operators.ranking import with_lag_and_lead
from varve.operators.versions import OPEN_VALID_TO

VERDICT = "verdict"
KEPT = "kept"


def classify_versions(
    history: DataFrame, keys: Sequence[str], version_id_col: str, has_key: Column
) -> DataFrame:
    """Add a `verdict` to every row and correct `valid_to` and `is_current` on kept rows only.

    `version_id_col` must be unique and increase in write order. `keys` are compared null-safely, and a null
    `valid_to` is treated as open-ended. The first matching verdict applies:

    - 'unplaced': the row fails `has_key` or has a null `valid_from`.
    - 'empty': `valid_to` is not after `valid_from`.
    - 'superseded': a row written later has the same key and `valid_from`.
    - 'merged': the previous version has the same hash and overlaps or is adjacent to this one.
    - 'kept': any other row. It ends with the last row merged into it, capped at the start of the next version.
    """
    start = F.col(VALID_FROM)
    end = F.col(VALID_TO)
    prev_row = F.col("_previous")
    next_row = F.col("_next")
    effective_end = F.coalesce(end, timestamp_literal(OPEN_VALID_TO))
    invalid_reason = F.when(~has_key | start.isNull(), "unplaced").when(
        effective_end <= start, "empty"
    )
    latest_row = F.max(
        F.struct(version_id_col, effective_end.alias(VALID_TO), SHA_KEY)
    ).alias("_row")
    deduped = (
        history.filter(invalid_reason.isNull())
        .groupBy(*keys, VALID_FROM)
        .agg(latest_row)
    )

    def can_merge(
        earlier_end: Column, later_start: Column, other_row: Column
    ) -> Column:
        return (
            (earlier_end >= later_start) & (other_row[SHA_KEY] == F.col(SHA_KEY))
        ).eqNullSafe(True)

    period = F.struct(start, end, SHA_KEY)
    flagged = with_lag_and_lead(
        deduped.select(*keys, start, "_row.*"), keys, VALID_FROM, period, by_hour=True
    ).select(
        *keys,
        version_id_col,
        start,
        F.least(end, next_row[VALID_FROM]).alias(VALID_TO),
        can_merge(prev_row[VALID_TO], start, prev_row).alias("_merged"),
        can_merge(end, next_row[VALID_FROM], next_row).alias("_continued"),
    )
    # Drop the interior rows of each run of mergeable versions, so the lead of its first row is its last row.
    boundaries = flagged.filter("NOT (_merged AND _continued)")
    boundaries = with_lag_and_lead(
        boundaries, keys, VALID_FROM, F.struct(end), by_hour=True
    )
    run_end = F.when(F.col("_continued"), next_row[VALID_TO]).otherwise(end)
    kept_versions = boundaries.filter("NOT _merged").select(
        version_id_col, F.lit(KEPT).alias(VERDICT), run_end.alias("_end")
    )
    verdicts = kept_versions.union(
        flagged.filter("_merged").select(version_id_col, F.lit("merged"), F.lit(None))
    )
    repaired_cols = {
        VALID_TO: F.coalesce("_end", end),
        IS_CURRENT: F.coalesce(
            F.col("_end") == timestamp_literal(OPEN_VALID_TO), F.col(IS_CURRENT)
        ),
        VERDICT: F.coalesce(invalid_reason, VERDICT, F.lit("superseded")),
    }
    return (
        history.join(verdicts, version_id_col, "left")
        .withColumns(repaired_cols)
        .select(*history.columns, VERDICT)
    )
