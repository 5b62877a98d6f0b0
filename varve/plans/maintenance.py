"""Table maintenance jobs: clustering, compaction, and listing files past their retention period."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.domain.entities import PROFILES, REACTIONS, SOURCES
from varve.operators.layout import cluster_by, get_target_file_bytes
from varve.session import create_literal_df, run_concurrently
from varve.sources import files
from varve.sources.lake import Lake
from varve.sources.tables import RETENTION_HOURS, Table, find_tables

MIN_CLUSTERED_BYTES = 64 * 1024


def with_data_file(df: DataFrame) -> DataFrame:
    """Add a `data_file` column with the path of the file each row was read from."""
    return df.withColumn("data_file", F.input_file_name())


def clustered_write_reactions(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    file_bytes: int | None = None,
) -> DataFrame:
    """Cluster all reactions by key into files of about `file_bytes`, so a lookup by id reads a single file."""
    lake = Lake(spark, source_dir, lake_dir)
    source_bytes = files.size(spark, lake.source_path(REACTIONS))
    file_count = math.ceil(
        source_bytes
        / (
            file_bytes
            or get_target_file_bytes(spark, source_bytes, MIN_CLUSTERED_BYTES)
        )
    )
    clustered_df = cluster_by(lake.source(REACTIONS), REACTIONS.keys, file_count)
    return with_data_file(
        lake.table("clustered", REACTIONS.name, REACTIONS.schema).replace(clustered_df)
    )


def compact_lake(
    spark: SparkSession, lake_dir: str, file_bytes: int | None = None
) -> DataFrame:
    """Compact the tables that grow with every load: histories and their logs (clustered by key) and the profile feed."""
    keyed_layers = ("silver", "streaming/bronze", "streaming/silver")
    cluster_keys = {
        f"{lake_dir}/{layer}/{entity.name}": entity.keys
        for layer in keyed_layers
        for entity in SOURCES
    }
    cluster_keys |= {
        f"{lake_dir}/{layer}/{PROFILES.name}": () for layer in ("bronze", "staging")
    }

    def compact_table(table: Table) -> tuple[str, int, int]:
        files_before = len(table.read().inputFiles())
        table.compact(file_bytes, cluster_keys[table.path])
        return table.path, files_before, len(table.read().inputFiles())

    tables = (Table(spark, path) for path in cluster_keys)
    file_counts = run_concurrently(
        spark, compact_table, (table for table in tables if table.exists)
    )
    return create_literal_df(
        spark, file_counts, "table string, files_before bigint, files_after bigint"
    )


def list_expired_folders(
    spark: SparkSession, lake_dir: str, retention_hours: float = RETENTION_HOURS
) -> DataFrame:
    """List folders of superseded or orphaned files that are past the retention period and can be deleted."""
    retention = timedelta(hours=retention_hours)
    expired_folders = [
        (table.path, folder, files.size(spark, folder))
        for table in find_tables(spark, lake_dir)
        for folder in table.expired_folders(retention)
    ]
    return create_literal_df(
        spark, expired_folders, "table string, folder string, bytes bigint"
    )
