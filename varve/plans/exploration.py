"""Exploratory jobs for the raw profile feed: schema inference, user ID matching and queries on landing files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.domain.current import make_snapshot_reader
from varve.domain.entities import ACCOUNTS, PROFILES
from varve.domain.profiles import PROFILE_FIELD_TYPES
from varve.functions.json_values import text_or_integer
from varve.functions.text import parse_integer
from varve.operators.documents import (
    infer_field_types,
    build_merged_schema,
    parse_json_objects,
)
from varve.operators.joins import lookup_join
from varve.sources.json_files import (
    JSON_GLOB,
    extract_inferred_field,
    read_documents,
    register_json_view,
    with_parsed_fields,
)
from varve.sources.lake import Lake
from varve.sources.tables import ROWS, Table


def json_schema_inference(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return every field path in the feed with its merged type, to detect undeclared fields and schema drift.

    The merged schema is stored with the paths and can be loaded with `read_inferred_feed_schema`.
    """
    lake = Lake(spark, source_dir, lake_dir)
    table = _get_field_types_table(lake)
    written_folders = table.write(infer_field_types(lake.source(PROFILES), "doc"))
    table.publish(
        {ROWS: written_folders},
        feed_schema=build_merged_schema(
            table.read_folders(written_folders)
        ).jsonValue(),
    )
    return table.read().select("path", "data_type")


def read_inferred_feed_schema(lake: Lake) -> StructType:
    """Return the schema stored by the latest `json_schema_inference` run in this lake."""
    return StructType.fromJson(_get_field_types_table(lake).progress["feed_schema"])


def _get_field_types_table(lake: Lake) -> Table:
    return lake.table("audit", f"{PROFILES.name}_members")


def details_account_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each parseable document's raw `userId` as a string, with the matching current account ID, if any."""
    lake = Lake(spark, source_dir)
    parsed = parse_json_objects(
        lake.source(PROFILES), "doc", {"userId": text_or_integer}, "document"
    )
    documents = (
        parsed.filter(F.col("document").isNotNull())
        .select(
            *PROFILES.position,
            text_or_integer(F.col("document.userId")).alias("raw_user_id"),
        )
        .withColumn(
            "spelled", parse_integer(F.col("raw_user_id"), "bigint", signed=True)
        )
    )
    accounts = make_snapshot_reader(lake.source)(ACCOUNTS, "account_id").withColumn(
        "id", F.col("account_id")
    )
    return lookup_join(documents, "spelled", accounts, "id", "left").drop("spelled")


def count_bot_flags(
    spark: SparkSession, landing_dir: str, pattern: str = JSON_GLOB
) -> DataFrame:
    """Count the parseable documents in a directory of JSON files, grouped by their nested bot flag."""
    documents = with_parsed_fields(
        read_documents(spark, landing_dir, pattern), PROFILE_FIELD_TYPES
    ).filter("readable")
    bot_flag = F.col("analyticsFlags.potentialBot").cast("int").alias("potential_bot")
    return documents.groupBy(bot_flag).agg(F.count("*").alias("documents"))


def first_keywords(
    spark: SparkSession,
    landing_dir: str,
    view: str = "landed_profiles",
    pattern: str = JSON_GLOB,
) -> DataFrame:
    """Register JSON files as a SQL view and return each document's username, creation year and first keyword."""
    documents = register_json_view(
        spark, landing_dir, view, pattern, scalars_as_text=True
    )
    fields = {
        "username": ("username",),
        "created_year": ("accountMetadata", "accountAge", "createdYear"),
        "first_keyword": ("profileAnalysis", "keywordsExtracted", 0),
    }
    return documents.select(
        *(
            extract_inferred_field(documents.schema, *path).alias(name)
            for name, path in fields.items()
        )
    )
