"""Incrementally loaded tables: snapshots, their SCD Type 2 histories, and per-load metrics.

Each table keeps a ledger of ingested row counts by source file and load. All pending loads are applied in a
single pass, so the query plan is the same for one load as for thousands.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.columns import INGEST_TIME, IS_CURRENT, VALID_FROM, VALID_TO
from varve.functions.dates import timestamp_literal
from varve.operators.loads import (
    find_first_pending_load,
    filter_from_load,
    count_new_rows_per_load,
    build_load_sequence,
)
from varve.operators.versions import merge_snapshots
from varve.sources.tables import CLOSED, CURRENT, ROWS, Table, generate_folder_name

LEDGER = "ledger"
LEDGER_SCHEMA = f"file bigint, {INGEST_TIME} timestamp, row_count bigint"
REPLACED = "replaced"

# Identifies a file, and changes if the file is overwritten. Spark evaluates filters on it before opening any file.
_FILE_ID = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"

# Returns one row per key and load, from the given load onward, or for all loads if given None.
type LoadReader = Callable[[int | None], DataFrame]


@dataclass(frozen=True)
class StagedSource:
    """A scan of the source files, paired with a reader for the hashed rows of their loads."""

    source: DataFrame
    rows_from: LoadReader


@dataclass(frozen=True)
class PendingLoads:
    """The loads to apply (from `first` onward, or all if None) and the `ledger`, stored in `folder`, to commit with them."""

    first: int | None
    folder: str
    ledger: DataFrame


class LoadTable(Table):
    """A table that tracks which source rows it has ingested."""

    # zstd compresses hexadecimal hashes by half, while Spark's default codec does not compress them at all.
    compression = "zstd"

    def ledger(self) -> DataFrame:
        return self._read_ledger(*self.folders(LEDGER))

    def pending(self, source_df: DataFrame) -> PendingLoads | None:
        """Compare a file scan with the ledger and return the pending loads, if any. Only rows in new files are counted."""
        if not self.folders(LEDGER):
            return self._pending(None, _count_by_file(source_df))
        applied_df = self.ledger()
        listing_df = self.spark.read.format("binaryFile").load(
            [unquote(uri) for uri in source_df.inputFiles()]
        )
        file_ids_df = listing_df.selectExpr(f"{_FILE_ID} AS file")
        new_file_ids = [
            str(file_id)
            for (file_id,) in file_ids_df.join(
                applied_df, "file", "left_anti"
            ).collect()
        ]
        if not new_file_ids:
            return None
        new_counts_df = _count_by_file(
            source_df.filter(f"{_FILE_ID} IN ({', '.join(new_file_ids)})")
        )
        available_df = self._pending(
            None, applied_df.join(file_ids_df, "file", "left_semi").union(new_counts_df)
        ).ledger
        if (first_load := find_first_pending_load(available_df, applied_df)) is None:
            return None
        archived_df = (
            count_new_rows_per_load(available_df, applied_df)
            .filter("gained < 0")
            .selectExpr("NULL AS file", INGEST_TIME, "-gained")
        )
        return self._pending(first_load, available_df.union(archived_df))

    def _pending(self, first_load: int | None, ledger_df: DataFrame) -> PendingLoads:
        folder = generate_folder_name()
        ledger_df.write.parquet(f"{self.path}/{folder}")
        return PendingLoads(first_load, folder, self._read_ledger(folder))

    def _read_ledger(self, folder: str) -> DataFrame:
        # The ledger is small (a few values per source file), so use one partition to aggregate and sort without a shuffle.
        return (
            self.spark.read.schema(LEDGER_SCHEMA)
            .parquet(f"{self.path}/{folder}")
            .coalesce(1)
        )


def _count_by_file(source_df: DataFrame) -> DataFrame:
    file_id = F.expr(_FILE_ID) if source_df.inputFiles() else F.lit(None).cast("bigint")
    by_file = source_df.select(file_id.alias("file"), INGEST_TIME).groupBy(
        "file", INGEST_TIME
    )
    return by_file.agg(F.count("*").alias("row_count"))


class SnapshotTable(LoadTable):
    """A table that each load fully overwrites. All loads from the last run are retained for the downstream layer."""

    def catch_up(self, source_df: DataFrame, read_loads: LoadReader) -> LoadReader:
        """Ingest pending loads and return a reader that uses the stored rows, falling back to `read_loads`."""
        if pending := self.pending(source_df):
            is_latest = (
                F.col(INGEST_TIME) == pending.ledger.select(F.max(INGEST_TIME)).scalar()
            )
            new_sections = self.write_sections(
                read_loads(pending.first), F.when(is_latest, ROWS).otherwise(REPLACED)
            )
            self.publish(
                new_sections | {LEDGER: [pending.folder]}, first_load=pending.first
            )

        def read_from_load(first_load: int | None) -> DataFrame:
            first_stored_load = self.progress["first_load"]
            has_all_loads = first_stored_load is None or (
                first_load is not None and first_stored_load <= first_load
            )
            return (
                filter_from_load(self.read(ROWS, REPLACED), first_load)
                if has_all_loads
                else read_loads(first_load)
            )

        return read_from_load


class SnapshotCopy(LoadTable):
    """A table derived from the latest snapshot only. Superseded loads are not copied."""

    def catch_up(self, source_df: DataFrame, latest_df: DataFrame) -> None:
        """Overwrite the table with `latest_df` if the source has pending loads."""
        if pending := self.pending(source_df):
            self.publish({ROWS: self.write(latest_df), LEDGER: [pending.folder]})


class LoadMetricsTable(LoadTable):
    """A table with one row of metrics per load, computed only for pending loads."""

    def catch_up(self, source_df: DataFrame, compute_metrics: LoadReader) -> DataFrame:
        """Compute the metrics of pending loads and return the metrics of all loads."""
        if pending := self.pending(source_df):
            metrics_df = self._typed(compute_metrics(pending.first))
            if pending.first is not None:
                metrics_df = metrics_df.union(
                    self.read().filter(
                        F.col(INGEST_TIME) < timestamp_literal(pending.first)
                    )
                )
            self.publish({ROWS: self.write(metrics_df), LEDGER: [pending.folder]})
        return self.read()


class HistoryTable(LoadTable):
    """An SCD Type 2 history built from a series of snapshots.

    Closed versions are stored separately from current ones, so in-order loads neither read nor rewrite them.
    Each merge writes files sorted by key, with non-overlapping key ranges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = keys

    def current(self) -> DataFrame:
        return self.read(CURRENT)

    def catch_up(
        self,
        staged: StagedSource,
        delete_missing: bool = True,
        rehash: Column | None = None,
    ) -> None:
        """Merge the source's pending loads into the history, oldest first, using `merge_snapshots`."""
        self.create_if_missing()
        if not (pending := self.pending(staged.source)):
            return
        current_df, closed_paths = self._before(pending.first)
        loads_df = (
            build_load_sequence(filter_from_load(pending.ledger, pending.first))
            if delete_missing
            else None
        )
        snapshots_df = staged.rows_from(pending.first)
        versions_df = merge_snapshots(
            current_df, snapshots_df, self.keys, loads_df, clustered=True, rehash=rehash
        )
        section_col = F.when(F.col(IS_CURRENT), CURRENT).otherwise(CLOSED)
        new_sections = self.write_sections(
            versions_df, section_col, [*self.keys, VALID_FROM]
        )
        self.add(
            new_sections,
            staying={CURRENT: [], CLOSED: closed_paths, LEDGER: [pending.folder]},
        )

    def _before(self, load_time: int | None) -> tuple[DataFrame | None, list[str]]:
        """Return the versions that were current just before `load_time`, and the paths of those already closed."""
        if load_time is None:
            return None, []
        if filter_from_load(self.ledger(), load_time).isEmpty():
            return self.current(), self.folders(CLOSED)
        closed_since_load = F.col(VALID_TO) >= timestamp_literal(load_time)
        affected_df, retained_paths = self.split(
            CLOSED, lambda df: df.filter(closed_since_load)
        )
        current_df = (
            self.current()
            .union(affected_df.filter(closed_since_load))
            .filter(F.col(VALID_FROM) < timestamp_literal(load_time))
        )
        return current_df, retained_paths + self.write(
            affected_df.filter(~closed_since_load)
        )
