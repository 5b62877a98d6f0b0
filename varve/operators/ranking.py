"""Exact ranks, lag/lead values, running totals and medians that avoid shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.session import materialize


def with_dense_rank(
    df: DataFrame, group_cols: Sequence[str], count_expr: Column, rank_col: str
) -> DataFrame:
    """Rank the rows of each non-null group by descending count. Equal counts share a rank.

    Only distinct counts are ranked. Counts that sum to n have fewer than sqrt(2n) + 1 distinct values, so
    the window stays small regardless of group size.
    """
    counted = materialize(df.withColumn("_count", count_expr))
    rank = F.dense_rank().over(
        Window.partitionBy(*group_cols).orderBy(F.desc("_count"))
    )
    ranks = counted.select(*group_cols, "_count").distinct().withColumn(rank_col, rank)
    return counted.join(ranks, [*group_cols, "_count"]).select(*df.columns, rank_col)


def with_lag_and_lead(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: Column,
    by_hour: bool = False,
) -> DataFrame:
    """Add `_previous` and `_next`, the lag and lead of the struct `value` per key (null if there is no such row).

    Rows must be unique per key and `time_col`. For skewed keys, `by_hour` partitions the window by key and hour,
    then runs a second window per key over only the first and last row of each hour.
    """

    def fill_lag_and_lead(
        input_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(time_col)
        window_exprs = {
            "_previous": F.lag(value).over(window),
            "_next": F.lead(value).over(window),
        }
        return input_df.withColumns(
            {name: F.coalesce(name, expr) for name, expr in window_exprs.items()}
        )

    df = df.withColumns({"_previous": F.lit(None), "_next": F.lit(None)})
    if not by_hour:
        return fill_lag_and_lead(df, *keys)
    hourly = fill_lag_and_lead(df, *keys, F.floor(F.unix_seconds(time_col) / 3600))
    is_interior = F.col("_previous").isNotNull() & F.col("_next").isNotNull()
    return hourly.filter(is_interior).unionByName(
        fill_lag_and_lead(hourly.filter(~is_interior), *keys)
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive running total `running_<name>` and a group total `total_<name>` for each of `sum_cols`.

    `order` must be unique within a non-null group. Rows are range-partitioned, and each partition's
    running total is offset by the sum of the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    subtotals = partitioned.groupBy(*group_cols, "_slice").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = subtotals.select(
        *group_cols,
        "_slice",
        *(
            (F.sum(name).over(group_window.orderBy("_slice")) - F.col(name)).alias(
                f"running_{name}"
            )
            for name in sum_cols
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in sum_cols),
    )
    local_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        f"running_{name}": F.col(f"running_{name}") + F.sum(name).over(local_window)
        for name in sum_cols
    }
    return (
        partitioned.join(offsets, [*group_cols, "_slice"])
        .withColumns(running_totals)
        .drop("_slice")
    )


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column with non-null values, averaging the middle two for an even count."""
    value_counts = (
        df.unpivot([], list(columns), "name", "value")
        .dropna()
        .groupBy("name", "value")
        .count()
    )
    cumulative = with_running_totals(value_counts, ["name"], ["value"], ["count"])
    running_count = F.col("running_count")
    total = F.col("total_count")
    middle_values = cumulative.filter(
        (2 * running_count >= total) & (2 * (running_count - F.col("count")) <= total)
    )
    return dict(middle_values.groupBy("name").avg("value").collect())
