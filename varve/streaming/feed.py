"""Incremental ingestion of the profile feed, from its document table or from JSON files in a landing folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.columns import INGEST_TIME, SHA_KEY
from varve.domain.entities import PROFILES
from varve.domain.profiles import (
    PROFILE_FIELD_TYPES,
    FIELD_TO_COLUMN,
    NESTED_COLUMNS,
    UNREADABLE_DOC,
    flatten_profiles,
    parse_feed,
)
from varve.domain.staging import stage_rows
from varve.sources.json_files import (
    JSON_GLOB,
    list_files,
    stream_documents,
    with_parsed_fields,
)
from varve.sources.lake import Lake
from varve.sources.tables import ROWS, QUARANTINE, Table
from varve.streaming.runner import run_until_complete


def ingest_feed(lake: Lake) -> tuple[Table, Table]:
    """Append each new document exactly once to bronze (nested) and to staging (flattened, with a row hash).

    Each document is parsed once for both tables. Malformed documents go to the `QUARANTINE` section of bronze.
    Returns the bronze and staging tables.
    """
    parsed_df = parse_feed(lake.source_stream(PROFILES))
    bronze = lake.table("bronze", PROFILES.name, parsed_df.schema)
    staging = lake.table(
        "staging", PROFILES.name, _stage_profiles(bronze.read()).schema
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not bronze.has_batch(batch_id):
            new_sections = bronze.write_sections(batch_df, _get_target_section())
            staging.append(
                _stage_profiles(bronze.read_folders(new_sections.get(ROWS, []))),
                batch_id=batch_id,
            )
            bronze.add(new_sections, batch_id=batch_id)

    bronze.create_if_missing()
    staging.create_if_missing()
    run_until_complete(parsed_df, bronze.checkpoint, append_batch)
    return bronze, staging


def _get_target_section() -> Column:
    return F.when(F.col(UNREADABLE_DOC).isNull(), ROWS).otherwise(QUARANTINE)


def _stage_profiles(profiles_df: DataFrame) -> DataFrame:
    return stage_rows(PROFILES, flatten_profiles(profiles_df))


def ingest_profile_files(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    pattern: str = JSON_GLOB,
    files_per_batch: int | None = None,
) -> Table:
    """Append the documents from new files in `landing_dir` that match `pattern` to a bronze table.

    Corrupt files and anything that is not a JSON object go to the `QUARANTINE` section with their file name and raw text.
    """
    unreadable_doc = F.when(~F.col("readable"), F.col("doc"))
    documents_df = (
        with_parsed_fields(
            stream_documents(spark, landing_dir, pattern, files_per_batch),
            PROFILE_FIELD_TYPES,
        )
        .withColumnsRenamed({"userId": "user_id"} | FIELD_TO_COLUMN)
        .withColumns(
            {INGEST_TIME: F.current_timestamp(), UNREADABLE_DOC: unreadable_doc}
        )
        .drop("doc", "readable")
    )
    bronze = Table(spark, table_dir, documents_df.schema.toNullable())

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not bronze.has_batch(batch_id):
            bronze.add(
                bronze.write_sections(batch_df, _get_target_section()),
                batch_id=batch_id,
            )

    bronze.create_if_missing()
    run_until_complete(documents_df, bronze.checkpoint, append_batch)
    return bronze


def triage_landing(
    spark: SparkSession, landing_dir: str, table_dir: str, pattern: str = JSON_GLOB
) -> DataFrame:
    """Ingest a landing folder and report each file's `status` and number of `documents` in bronze.

    A file is 'ignored' as long as its name does not match `pattern`; otherwise it is 'damaged' or 'loaded'.
    """
    landing_files_df = list_files(spark, landing_dir, pattern)
    bronze = ingest_profile_files(spark, landing_dir, table_dir, pattern)
    aggregations = F.bool_or("damaged").alias("damaged"), F.count_if(
        F.col(UNREADABLE_DOC).isNull()
    ).alias("documents")
    file_stats_df = (
        bronze.read(ROWS, QUARANTINE).groupBy("file_name").agg(*aggregations)
    )
    status = (
        F.when(~F.col("matches"), "ignored")
        .when(F.col("empty") | F.col("damaged"), "damaged")
        .otherwise("loaded")
    )
    return landing_files_df.join(file_stats_df, "file_name", "left").select(
        "file_name",
        status.alias("status"),
        F.zeroifnull("documents").alias("documents"),
    )


def details_feed_bronze(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the profile feed and return one nested row per readable document."""
    bronze, _ = ingest_feed(Lake(spark, source_dir, lake_dir))
    return bronze.read().select(*NESTED_COLUMNS)


def details_feed_flatten(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the profile feed and return one flattened, cleaned row per readable document."""
    _, staging = ingest_feed(Lake(spark, source_dir, lake_dir))
    return staging.read().drop(SHA_KEY)


def details_feed_audit(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest the profile feed and count, per delivered file, the documents excluded from all histories, by reason."""
    bronze, _ = ingest_feed(Lake(spark, source_dir, lake_dir))
    is_unreadable = F.col(UNREADABLE_DOC).isNotNull()
    return (
        bronze.read(ROWS, QUARANTINE)
        .groupBy(INGEST_TIME, "file_name")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(is_unreadable).alias("unreadable"),
            F.count_if(~is_unreadable & F.col("user_id").isNull()).alias(
                "without_user"
            ),
        )
    )
