"""Choosing one row per business key.

Where rows tie, the greatest wins: columns compared in table order, nulls lowest, text bytewise. The
choice is an aggregate rather than a window, so the copies of a hot key collapse before the shuffle.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.columns import INGEST_TIME


def has_key(keys: Sequence[str], how: Literal["all", "any"] = "all") -> Column:
    """Whether all of the key columns, or any of them, are filled."""
    return reduce(
        {"all": operator.and_, "any": operator.or_}[how],
        (F.col(key).isNotNull() for key in keys),
    )


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """One row per complete key: the greatest by the `order` columns, then by the others."""
    keyed = rows.filter(has_key(keys))
    compared = [
        *order,
        *(name for name in rows.columns if name not in keys and name not in order),
    ]
    if not compared:
        return keyed.distinct()
    kept = keyed.groupBy(*keys).agg(F.max(F.struct(*compared)).alias("_row"))
    return kept.select(*keys, "_row.*").select(rows.columns)


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> DataFrame:
    """The newest row of each complete key across all loads; `order` settles ties within a load first."""
    return deduplicate_by_key(rows, keys, [INGEST_TIME, *order])
