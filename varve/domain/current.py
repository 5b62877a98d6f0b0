"""Snapshot readers that provide the current state of a table to the marts."""

from collections.abc import Callable
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.columns import INGEST_TIME
from varve.domain.entities import Entity
from varve.domain.staging import flatten_source
from varve.functions.dates import timestamp_literal
from varve.operators.keys import deduplicate_by_key, get_latest_per_key
from varve.operators.loads import filter_latest_load


class SnapshotReader(Protocol):
    """Return the requested columns of a table with one row per key, decoupling marts from the data source."""

    def __call__(self, entity: Entity, *columns: str) -> DataFrame: ...


def make_snapshot_reader(
    read_source: Callable[[Entity], DataFrame], at: datetime | None = None
) -> SnapshotReader:
    """Build a reader for the latest snapshot, or the one as of `at`, from the sources without using history tables."""

    def read_snapshot(entity: Entity, *columns: str) -> DataFrame:
        df = read_source(entity)
        if at:
            df = df.filter(F.col(INGEST_TIME) <= timestamp_literal(at))
        order_by = entity.position
        required_columns = dict.fromkeys(
            [
                *entity.keys,
                *order_by,
                *(columns if order_by else _dedup_columns(entity, columns)),
            ]
        )
        if entity.absence_deletes:
            return deduplicate_by_key(
                filter_latest_load(df).select(*required_columns), entity.keys
            ).select(*columns)
        return get_latest_per_key(
            flatten_source(entity, df).select(*required_columns, INGEST_TIME),
            entity.keys,
            order_by,
        ).select(*columns)

    return read_snapshot


def _dedup_columns(entity: Entity, columns: tuple[str, ...]) -> list[str]:
    """Return the non-key columns up to and including the last requested one.

    Deduplication compares columns in schema order, so later columns can be pruned.
    """
    requested_positions = [
        position for position, name in enumerate(entity.values, 1) if name in columns
    ]
    return entity.values[: max(requested_positions, default=0)]
