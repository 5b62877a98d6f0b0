"""Join and union helpers shared across jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def lookup_join(
    df: DataFrame,
    foreign_key: str,
    lookup_df: DataFrame,
    lookup_key: str,
    how: str = "inner",
) -> DataFrame:
    """Add the non-key columns of `lookup_df` by joining `foreign_key` to its integer `lookup_key`.

    The join key may be heavily skewed. Spark broadcasts the lookup table if it is small enough at runtime,
    and otherwise splits skewed partitions, but only when both sides come directly from the join's own
    shuffle. A lookup table just deduplicated on its key would skip that shuffle, so the join forces one by
    comparing the keys' bitwise complements, which no upstream stage is partitioned on.
    """
    join_condition = F.bitwise_not(foreign_key) == F.bitwise_not("_parent")
    return df.join(
        lookup_df.withColumnRenamed(lookup_key, "_parent"), join_condition, how
    ).drop("_parent")


def semi_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` that have a matching key in `other_df`."""
    return df.join(other_df.select(*keys).distinct(), list(keys), "left_semi").select(
        df.columns
    )


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of `df` that have no matching key in `other_df`."""
    return df.join(other_df.select(*keys).distinct(), list(keys), "left_anti").select(
        df.columns
    )
