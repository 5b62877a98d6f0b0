"""Persisted counts, updated incrementally by each micro-batch."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.operators.layout import cluster_by, pruned_semi_join
from varve.sources.tables import ROWS, Table


def upsert_counts(
    table: Table,
    steps: DataFrame,
    keys: Sequence[str],
    layout: str | None = None,
    **progress: Any,
) -> None:
    """Add the deltas in the non-key columns of `steps` to the stored counts, skipping batches already committed.

    Null keys are grouped like any other, and keys whose counts are all 0 are removed. For a large table, set `layout`
    to a non-null integer key column to cluster by it and rewrite only the files containing affected keys.
    """
    if table.has_batch(progress.get("batch_id")):
        return
    existing_df, unchanged_files = (
        table.split(ROWS, lambda df: pruned_semi_join(df, steps, [layout]))
        if layout
        else (table.read(), [])
    )
    count_columns = existing_df.drop(*keys).columns
    totals_df = (
        existing_df.unionByName(steps)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    totals_df = totals_df.filter(" OR ".join(f"{name} <> 0" for name in count_columns))
    table.add(
        {ROWS: table.write(cluster_by(totals_df, [layout]) if layout else totals_df)},
        {ROWS: unchanged_files},
        **progress,
    )
