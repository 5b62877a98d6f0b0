"""Parquet tables with atomic commits.

Every write goes to a new folder and is committed by swapping the table's pointer file for one that references it.
The pointer also records the last load or micro-batch. As a result, a failed job leaves the table unchanged, replays
are idempotent, and readers of replaced files are unaffected. A table supports only one writer at a time.
"""

import json
import math
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.operators.conform import conform_to_schema
from varve.operators.layout import cluster_by, get_target_file_bytes
from varve.sources import files

POINTER_FILE = "_current.json"
RETENTION_HOURS = 720
MIN_COMPACTED_BYTES = 4 * 1024 * 1024

# The sections that make up a table's content: plain rows, or the current and closed versions of a history.
ROWS = "rows"
CURRENT = "current"
CLOSED = "closed"
CONTENT_SECTIONS = (ROWS, CURRENT, CLOSED)

QUARANTINE = "set_aside"

# Maps each section name to its folder or file paths, relative to the table root.
type Sections = dict[str, list[str]]


class Table:
    """A Parquet table. If no `schema` is declared, it is inferred from the first write."""

    # The Parquet codec, defaulting to the session's. It is stored in the pointer so that compaction preserves it.
    compression: str | None = None

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.path = path
        self.exists = files.exists(spark, f"{path}/{POINTER_FILE}")
        pointer = (
            json.loads(files.read_text(spark, f"{path}/{POINTER_FILE}"))
            if self.exists
            else {}
        )
        self.sections: Sections = pointer.get("sections", {})
        self.progress: dict[str, Any] = pointer.get("progress", {})
        self.compression = pointer.get("compression") or self.compression
        if schema is None and self.exists:
            schema = StructType.fromJson(pointer["schema"])
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    @property
    def checkpoint(self) -> str:
        """The checkpoint location of the stream that writes to this table, colocated so the two stay together."""
        return f"{self.path}/_checkpoint"

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether this micro-batch is already committed. Only the last batch is ever redelivered."""
        last_batch_id = self.progress.get("batch_id", -1)
        if batch_id is not None and batch_id < last_batch_id:
            raise ValueError(
                f"{self.path} is ahead of its stream checkpoint, which must have been replaced"
            )
        return batch_id == last_batch_id

    def folders(self, *sections: str) -> list[str]:
        """Return the folders of the given sections, defaulting to the content sections."""
        return [
            folder
            for name in sections or CONTENT_SECTIONS
            for folder in self.sections.get(name, [])
        ]

    def read(self, *sections: str) -> DataFrame:
        """Read the given sections, defaulting to the content sections."""
        return self.read_folders(self.folders(*sections))

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        if self.schema is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        if not folders:
            return (
                self.spark.range(0)
                .select(F.lit(None).cast(self.schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def split(
        self, section: str, filter_affected: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, list[str]]:
        """Split a section for copy-on-write: return all rows of the files with an affected row, and the paths to retain."""
        df = self.read(section)
        if not self.folders(section):
            return df, []
        affected_files_df = (
            filter_affected(df.withColumn("_file", F.col("_metadata.file_path")))
            .select("_file")
            .distinct()
        )
        affected_paths = {
            _get_relative_path(uri) for (uri,) in affected_files_df.collect()
        }
        retained_paths = (
            sorted(set(map(_get_relative_path, df.inputFiles())) - affected_paths)
            if affected_paths
            else self.folders(section)
        )
        return self.read_folders(sorted(affected_paths)), retained_paths

    def create_if_missing(self) -> None:
        if not self.exists:
            self.publish({})

    def replace(self, df: DataFrame, **progress: Any) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows."""
        self.publish({ROWS: self.write(df)}, **progress)
        return self.read()

    def append(self, df: DataFrame, **progress: Any) -> None:
        """Append `df`, unless it is a micro-batch that is already committed."""
        if not self.has_batch(progress.get("batch_id")):
            self.add({ROWS: self.write(df)}, **progress)

    def write(self, df: DataFrame) -> list[str]:
        """Write `df` to a new folder that is invisible to readers until it is published."""
        folder = generate_folder_name()
        self._typed(df).write.parquet(
            f"{self.path}/{folder}", compression=self.compression
        )
        return [folder]

    def write_sections(
        self, df: DataFrame, section_col: Column, order: Sequence[str] = ()
    ) -> Sections:
        """Like `write`, but partition the rows into sections by `section_col` in a single job, sorted by `order`."""
        folder = generate_folder_name()
        sorted_df = (
            self._typed(df)
            .withColumn("section", section_col)
            .sortWithinPartitions("section", *order)
        )
        sorted_df.write.partitionBy("section").parquet(
            f"{self.path}/{folder}", compression=self.compression
        )
        partitions = [
            name
            for name in files.list_modification_times(
                self.spark, f"{self.path}/{folder}"
            )
            if name.startswith("section=")
        ]
        return {
            name.removeprefix("section="): [f"{folder}/{name}"] for name in partitions
        }

    def add(
        self, new_sections: Sections, staying: Sections | None = None, **progress: Any
    ) -> None:
        """Commit newly written folders alongside the existing ones, unless the batch is already committed.

        For each section in `staying`, only the paths listed there are retained.
        """
        if not self.has_batch(progress.get("batch_id")):
            retained = self.sections | (staying or {})
            self.publish(
                {
                    name: retained.get(name, []) + new_sections.get(name, [])
                    for name in retained | new_sections
                },
                **progress,
            )

    def publish(self, sections: Sections, **progress: Any) -> None:
        """Atomically commit `sections` as the table's new state, together with its `progress`."""
        for folder in _get_top_level_folders(self.sections) - _get_top_level_folders(
            sections
        ):
            files.write_text(self.spark, f"{self.path}/{folder}/_replaced", "")
        pointer = {
            "schema": self.schema.jsonValue(),
            "sections": sections,
            "progress": self.progress | progress,
        }
        files.write_text(
            self.spark,
            f"{self.path}/{POINTER_FILE}",
            json.dumps(pointer | {"compression": self.compression}),
        )
        self.exists, self.sections, self.progress = True, sections, pointer["progress"]

    def compact(
        self, target_bytes: int | None = None, keys: Sequence[str] = ()
    ) -> None:
        """Rewrite the table into files of about `target_bytes`, clustered by any `keys`, if that reduces the file count."""
        compacted = {}
        for section in (*CONTENT_SECTIONS, QUARANTINE):
            total_bytes = sum(
                files.size(self.spark, f"{self.path}/{folder}")
                for folder in self.folders(section)
            )
            target_file_count = math.ceil(
                total_bytes
                / (
                    target_bytes
                    or get_target_file_bytes(
                        self.spark, total_bytes, MIN_COMPACTED_BYTES
                    )
                )
            )
            df = self.read(section)
            if len(df.inputFiles()) > target_file_count:
                compacted[section] = self.write(
                    cluster_by(df, keys, target_file_count)
                    if keys
                    else df.coalesce(target_file_count)
                )
        if compacted:
            self.publish(self.sections | compacted)

    def expired_folders(
        self, retention: timedelta = timedelta(hours=RETENTION_HOURS)
    ) -> list[str]:
        """Return the data folders that were replaced or orphaned more than `retention` ago.

        They are safe to delete, but deletion is left to the storage administrator.
        """
        cutoff = time.time() - retention.total_seconds()
        active_folders = _get_top_level_folders(self.sections)
        return sorted(
            f"{self.path}/{name}"
            for name, modified_at in files.list_modification_times(
                self.spark, self.path
            ).items()
            if name.startswith("data-") and name not in active_folders
            if max(
                [
                    modified_at,
                    *files.list_modification_times(
                        self.spark, f"{self.path}/{name}"
                    ).values(),
                ]
            )
            <= cutoff
        )

    def _typed(self, df: DataFrame) -> DataFrame:
        if self.schema is None:
            self.schema = df.schema.toNullable()
        return conform_to_schema(df, self.schema)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current content of the table at `path`."""
    return Table(spark, path).read()


def find_tables(spark: SparkSession, folder: str) -> Iterator[Table]:
    """Recursively yield all tables at or below `folder`."""
    if files.exists(spark, f"{folder}/{POINTER_FILE}"):
        yield Table(spark, folder)
    elif not files.is_file(spark, folder):
        for name in sorted(files.list_modification_times(spark, folder)):
            yield from find_tables(spark, f"{folder}/{name}")


def generate_folder_name() -> str:
    return f"data-{uuid.uuid4().hex}"


def _get_top_level_folders(sections: Sections) -> set[str]:
    return {
        folder.partition("/")[0] for folders in sections.values() for folder in folders
    }


def _get_relative_path(file: str) -> str:
    return file[file.rindex("/data-") + 1 :]
