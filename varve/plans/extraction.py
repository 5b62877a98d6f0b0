"""Ingest data into the source tables from the application database and a landing directory of JSON files.

Each load is written as one partition of its source table and becomes visible only once it is complete.
"""

import json
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.columns import INGEST_TIME
from varve.domain.entities import EXTRACTS, PROFILES, Entity
from varve.domain.profiles import PROFILE_FIELD_TYPES
from varve.operators.conform import conform_to_schema
from varve.operators.joins import union_all
from varve.operators.loads import with_ingest_time
from varve.sources import files
from varve.sources.database import Database, DatabaseTable
from varve.sources.json_files import JSON_GLOB, stream_documents, with_parsed_fields
from varve.sources.lake import Lake
from varve.streaming.runner import run_until_complete


def ingest_extracts(
    lake: Lake,
    database: Database,
    tables: Mapping[Entity, str],
    load_time: datetime | None = None,
) -> None:
    """Append a full extract of each database table in `tables` to its source table.

    Tables are read sequentially to stay within the database's `connections` limit.
    An empty table produces no load, so it causes no deletes in its history.
    """
    for entity, table_name in tables.items():
        extract = with_ingest_time(
            DatabaseTable(lake.spark, database, table_name, entity.keys).read(),
            load_time,
        )
        files.add_partitions(
            conform_to_schema(extract, StructType.fromDDL(entity.schema)),
            lake.source_path(entity),
            INGEST_TIME,
        )


def ingest_documents(lake: Lake, landing_dir: str, pattern: str = JSON_GLOB) -> None:
    """Append the raw documents from unprocessed JSON files to the profile feed.

    A corrupt file is ingested as one unparseable document, which the bronze layer quarantines under the file name.
    """
    documents = stream_documents(lake.spark, landing_dir, pattern, lake.files_per_batch)
    df = with_parsed_fields(
        documents, {"userId": PROFILE_FIELD_TYPES["userId"]}
    ).select(
        F.col("userId").alias("user_id"),
        *PROFILES.position,
        "doc",
        # A replayed micro-batch keeps its timestamp and maps to the same partition, making the write idempotent.
        F.current_timestamp().alias(INGEST_TIME),
    )
    feed_path = lake.source_path(PROFILES)
    run_until_complete(
        df,
        f"{feed_path}/_checkpoint",
        lambda batch, _: files.add_partitions(batch, feed_path, INGEST_TIME),
    )


def extract_database(
    spark: SparkSession,
    source_dir: str,
    connection_file: str,
    load_time: datetime | None = None,
) -> DataFrame:
    """Extract the application database into the source tables and return row counts for all their loads.

    `connection_file` is a JSON file with the `Database` fields, which keeps credentials off the command
    line. Its optional `tables` key maps the sources to extract to their database table names.
    """
    lake = Lake(spark, source_dir)
    config = json.loads(files.read_text(spark, connection_file))
    entities = {entity.name: entity for entity in EXTRACTS}
    tables = {
        entities[source]: name
        for source, name in config.pop("tables", dict(zip(entities, entities))).items()
    }
    ingest_extracts(lake, Database(**config), tables, load_time)
    return union_all(_count_rows_per_load(lake, entity) for entity in tables)


def extract_profile_files(
    spark: SparkSession, source_dir: str, landing_dir: str, pattern: str = JSON_GLOB
) -> DataFrame:
    """Ingest new JSON files from `landing_dir` into the profile feed and return row counts for all its loads."""
    lake = Lake(spark, source_dir)
    ingest_documents(lake, landing_dir, pattern)
    return _count_rows_per_load(lake, PROFILES)


def _count_rows_per_load(lake: Lake, entity: Entity) -> DataFrame:
    loads = lake.source(entity).groupBy(
        F.lit(entity.name).alias("table_name"), INGEST_TIME
    )
    return loads.agg(F.count("*").alias("row_count"))
