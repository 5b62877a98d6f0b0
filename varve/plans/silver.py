"""Silver layer: the SCD Type 2 history of every source, merged incrementally by load."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.columns import END_REASON, INGEST_TIME, IS_CURRENT, VALID_FROM, VALID_TO
from varve.domain import entities
from varve.domain.entities import Entity
from varve.domain.staging import (
    deduplicate_per_load,
    recompute_row_hash,
    stage_rows,
    flatten_source,
)
from varve.operators.joins import union_all
from varve.operators.loads import filter_from_load, materialize_load_sequence
from varve.operators.temporal import check_history_integrity
from varve.operators.versions import DELETED, UPDATED, merge_snapshots
from varve.session import run_concurrently
from varve.sources.lake import Lake
from varve.sources.load_tables import HistoryTable, LoadMetricsTable, StagedSource

PERIOD_SCHEMA = f"{VALID_FROM} timestamp, {VALID_TO} timestamp, {IS_CURRENT} boolean, {END_REASON} string"


def merge_staged(lake: Lake, entity: Entity, staged: StagedSource) -> HistoryTable:
    """Merge pending staged loads into the history table."""
    versioned_df = stage_rows(entity, flatten_source(entity, lake.source(entity))).drop(
        *entity.position, INGEST_TIME
    )
    schema = StructType(
        versioned_df.schema.fields + StructType.fromDDL(PERIOD_SCHEMA).fields
    ).toNullable()
    history = HistoryTable(
        lake.spark, lake.path("silver", entity.name), entity.keys, schema
    )
    history.catch_up(
        staged, entity.absence_deletes, recompute_row_hash(entity, versioned_df)
    )
    return history


def merge_source(lake: Lake, entity: Entity) -> HistoryTable:
    """Merge a source's loads directly into its history table, staging them on the fly."""
    return merge_staged(lake, entity, _stage_lazily(lake, entity))


def _stage_lazily(lake: Lake, entity: Entity) -> StagedSource:
    source_df = lake.source(entity)
    return StagedSource(
        source_df,
        lambda first_load: stage_rows(
            entity,
            deduplicate_per_load(
                entity, flatten_source(entity, filter_from_load(source_df, first_load))
            ),
        ),
    )


def build_history_view(lake: Lake, entity: Entity) -> DataFrame:
    """Return the history that merging all loads would store, as a view allowing filter and projection pushdown."""
    staged = _stage_lazily(lake, entity)
    loads = materialize_load_sequence(staged.source) if entity.absence_deletes else None
    return merge_snapshots(None, staged.rows_from(None), entity.keys, loads)


def build_load_report(lake: Lake, histories: dict[Entity, HistoryTable]) -> DataFrame:
    """Return change counts per history table and load, derived from the versions' validity periods."""
    events_df = union_all(
        _count_load_events(lake, entity, history)
        for entity, history in histories.items()
    )
    opened, updated, deleted, delivered = (
        F.sum(F.when(F.col("event") == event, F.col("times")).otherwise(0))
        for event in ("opened", UPDATED, DELETED, "delivered")
    )
    load_counts_df = events_df.groupBy("table_name", INGEST_TIME).agg(
        (opened - updated).alias("inserted"),
        updated.alias("updated"),
        deleted.alias("deleted"),
        delivered.alias("delivered"),
    )
    inserted = F.col("inserted")
    current_rows = F.sum(inserted - F.col("deleted")).over(
        Window.partitionBy("table_name").orderBy(INGEST_TIME)
    )
    # When missing keys count as deletes, a load contains exactly the keys that are current after it.
    is_full_snapshot = F.col("table_name").isin(
        [entity.name for entity in histories if entity.absence_deletes]
    )
    keys_in_load = F.when(is_full_snapshot, current_rows).otherwise(F.col("delivered"))
    return load_counts_df.withColumns(
        {
            "unchanged": keys_in_load - inserted - F.col("updated"),
            "current_rows": current_rows,
        }
    ).drop("delivered")


def _count_load_events(lake: Lake, entity: Entity, history: HistoryTable) -> DataFrame:
    """Return a table's load events as rows of `ingest_time`, `event` and occurrence count (`times`)."""
    version_boundaries = F.stack(
        F.lit(2), F.col(VALID_FROM), F.lit("opened"), F.col(VALID_TO), F.col(END_REASON)
    )
    events_df = (
        history.read().select(version_boundaries.alias(INGEST_TIME, "event")).dropna()
    )
    events_df = events_df.union(
        history.ledger().select(INGEST_TIME, F.lit("loaded"))
    ).withColumn("times", F.lit(1))
    if not entity.absence_deletes:
        staged = _stage_lazily(lake, entity)
        metrics_path = lake.path("audit", f"{entity.name}_keys")
        key_counts_df = LoadMetricsTable(lake.spark, metrics_path).catch_up(
            staged.source,
            lambda first_load: staged.rows_from(first_load)
            .groupBy(INGEST_TIME)
            .count(),
        )
        events_df = events_df.union(
            key_counts_df.select(INGEST_TIME, F.lit("delivered"), "count")
        )
    return events_df.withColumn("table_name", F.lit(entity.name))


def silver_history_load(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge all twelve sources into their history tables and report inserts, updates and deletes per load."""
    lake = Lake(spark, source_dir, lake_dir)
    return build_load_report(lake, _merge_sources(lake))


def silver_integrity_check(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Update the twelve history tables and check each for overlapping, empty and redundant versions."""
    return union_all(
        check_history_integrity(history.read(), entity.keys).select(
            F.lit(entity.name).alias("table_name"), "*"
        )
        for entity, history in _merge_sources(Lake(spark, source_dir, lake_dir)).items()
    )


def _merge_sources(lake: Lake) -> dict[Entity, HistoryTable]:
    return dict(
        run_concurrently(
            lake.spark,
            lambda entity: (entity, merge_source(lake, entity)),
            entities.SOURCES,
        )
    )


def _versions(
    spark: SparkSession, source_dir: str, lake_dir: str | None, entity: Entity
) -> DataFrame:
    return (
        merge_source(Lake(spark, source_dir, lake_dir), entity).read().drop(END_REASON)
    )


def silver_account_user_history(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Update and return the account history. A password change creates a version, but passwords are never stored."""
    return _versions(spark, source_dir, lake_dir, entities.ACCOUNTS)


def silver_account_details_history(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Update and return the flattened profile history. Loads are partial, so missing accounts are not deleted."""
    return _versions(spark, source_dir, lake_dir, entities.PROFILES)


def silver_follow_relationship_history(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Update and return the follow history. A pair missing from an extract keeps its current version."""
    return _versions(spark, source_dir, lake_dir, entities.FOLLOWS)


def silver_time_dim_history(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Update and return the calendar history, including corrected and deleted days."""
    return _versions(spark, source_dir, lake_dir, entities.CALENDAR)


def silver_advertisers_history(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Update and return the advertiser history, including billing status."""
    return _versions(spark, source_dir, lake_dir, entities.ADVERTISERS)


def silver_advertisements_history(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Update and return the ad history, with accents stripped and euro prices added."""
    return _versions(spark, source_dir, lake_dir, entities.ADVERTISEMENTS)


def silver_posts_history(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Update and return the post history. A soft delete is treated as a regular update."""
    return _versions(spark, source_dir, lake_dir, entities.POSTS)


def silver_post_media_history(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Update and return the attachment history. Moving a file between posts closes one pair and opens another."""
    return _versions(spark, source_dir, lake_dir, entities.POST_MEDIA)


def silver_hashtags_history(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Update and return the hashtag history, including renames and deletes."""
    return _versions(spark, source_dir, lake_dir, entities.HASHTAGS)


def silver_post_hashtag_history(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Update and return the history of when each hashtag was added to and removed from a post."""
    return _versions(spark, source_dir, lake_dir, entities.POST_HASHTAGS)


def silver_post_comments_history(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Update and return the comment history, including edits, moderation and deletes."""
    return _versions(spark, source_dir, lake_dir, entities.COMMENTS)


def silver_reactions_history(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Update and return the reaction history, including changed and withdrawn reactions."""
    return _versions(spark, source_dir, lake_dir, entities.REACTIONS)
