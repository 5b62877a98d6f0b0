"""File layout helpers for file sizing, clustering and data skipping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.operators.joins import semi_join
from varve.operators.keys import has_key

TARGET_FILE_BYTES = 128 * 1024 * 1024
KEY_RANGES = 32


def get_target_file_bytes(spark: SparkSession, table_bytes: int, min_bytes: int) -> int:
    """Return the target file size, reduced for small tables (down to `min_bytes`) so that every core gets a file."""
    bytes_per_core = table_bytes // spark.sparkContext.defaultParallelism + 1
    return min(TARGET_FILE_BYTES, max(min_bytes, bytes_per_core))


def cluster_by(
    df: DataFrame, columns: Sequence[str], n_files: int | None = None
) -> DataFrame:
    """Range-partition and sort by `columns`, giving files non-overlapping ranges for data skipping.

    Rows where all of the columns are null are never looked up, so they are salted to spread across as many
    files as needed. If `n_files` is omitted, Spark sizes the partitions from the data.
    """
    null_key_salt = F.when(~has_key(columns, "any"), F.xxhash64(*df.columns))
    partition_args = [n_files] if n_files else []
    return df.repartitionByRange(
        *partition_args, *columns, null_key_salt
    ).sortWithinPartitions(*columns)


def filter_by_key_ranges(df: DataFrame, other_df: DataFrame, column: str) -> DataFrame:
    """Filter `df` to a few ranges of the integer `column` that together cover its values in `other_df`.

    The predicate is pushed down to the scan, which skips out-of-range files and pages of a sorted table.
    """
    keys_df = (
        other_df.select(column)
        .dropna()
        .distinct()
        .repartitionByRange(KEY_RANGES, column)
    )
    bounds = (
        keys_df.groupBy(F.spark_partition_id().alias("_slice"))
        .agg(F.min(column), F.max(column))
        .collect()
    )
    return df.filter(
        " OR ".join(
            f"({column} >= {low} AND {column} <= {high})" for _, low, high in bounds
        )
        or "false"
    )


def pruned_semi_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join a sorted table with `other_df`, pruning the scan by ranges of the first join key."""
    return semi_join(filter_by_key_ranges(df, other_df, keys[0]), other_df, keys)
