"""The two end-to-end pipelines. Both are incremental and can be restarted after an interruption at any point."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.columns import IS_CURRENT, VALID_TO
from varve.domain.current import make_snapshot_reader
from varve.domain.entities import PROFILES, SOURCES, Entity
from varve.domain.staging import deduplicate_per_load
from varve.operators.joins import union_all
from varve.operators.keys import get_latest_per_key
from varve.operators.loads import filter_from_load
from varve.operators.rules import enforce_rules
from varve.plans.bronze import load_extracts
from varve.plans.gold import ACCOUNT_MASTER_ALL, STREAMED_MARTS, refresh_marts
from varve.plans.silver import merge_staged
from varve.session import run_concurrently
from varve.sources.lake import Lake
from varve.sources.load_tables import StagedSource
from varve.sources.tables import ROWS, QUARANTINE
from varve.streaming.feed import ingest_feed
from varve.streaming.histories import TRACKING, sync_source_history, to_upserts

STREAMED_GOLD = "streaming/gold"


def medallion_run(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Process all new loads through bronze and silver, refresh gold, and return row counts for the 29 tables.

    Tables within a layer are loaded concurrently. A layer starts only after the previous one has succeeded.
    """
    lake = Lake(spark, source_dir, lake_dir)

    def ingest(entity: Entity) -> StagedSource:
        if entity is not PROFILES:
            return load_extracts(lake, entity)
        bronze, staging = ingest_feed(lake)
        return StagedSource(
            bronze.read(ROWS, QUARANTINE),
            lambda first_load: deduplicate_per_load(
                entity, filter_from_load(staging.read(), first_load)
            ),
        )

    staged_sources = dict(zip(SOURCES, run_concurrently(spark, ingest, SOURCES)))
    histories = run_concurrently(
        spark,
        lambda entity: merge_staged(lake, entity, staged_sources[entity]),
        SOURCES,
    )
    silver = dict(zip(SOURCES, histories))
    gold = refresh_marts(
        lake, lambda entity, *columns: silver[entity].current().select(*columns)
    )

    count_dfs = [
        *(
            _count_table_rows(
                "bronze", entity.name, lake.table("bronze", entity.name).read()
            )
            for entity in SOURCES
        ),
        *(
            _count_table_rows("silver", entity.name, history.read(), F.col(IS_CURRENT))
            for entity, history in silver.items()
        ),
        *(_count_table_rows("gold", name, df) for name, df in gold.items()),
    ]
    return union_all(count_dfs).withColumnRenamed("marked", "current_count")


def declarative_refresh(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream all new rows through the data quality rules into eleven history tables, then refresh five marts.

    Violating a 'fail' rule raises `RuleViolation` before any mart is updated.
    """
    lake = Lake(spark, source_dir, lake_dir, files_per_batch)
    silver = dict(
        zip(
            TRACKING,
            run_concurrently(
                spark, lambda entity: sync_source_history(lake, entity), TRACKING
            ),
        )
    )
    read_snapshot = make_snapshot_reader(lake.source)

    def read_current(entity: Entity, *columns: str) -> DataFrame:
        return (
            silver[entity].open_versions().select(*columns)
            if entity in silver
            else read_snapshot(entity, *columns)
        )

    gold = refresh_marts(lake, read_current, STREAMED_MARTS, STREAMED_GOLD)

    is_open = F.col(VALID_TO).isNull()
    count_dfs = [
        *(
            _count_table_rows("silver", entity.name, history.versions.read(), is_open)
            for entity, history in silver.items()
        ),
        *(_count_table_rows("gold", name, df) for name, df in gold.items()),
    ]
    failures_df = union_all(
        history.rule_counts.read().select(
            F.lit(entity.name).alias("table_name"), "failed"
        )
        for entity, history in silver.items()
    )
    return (
        union_all(count_dfs)
        .join(
            failures_df.groupBy("table_name").agg(F.sum("failed").alias("failed")),
            "table_name",
            "left",
        )
        .select(
            "layer",
            "table_name",
            "row_count",
            F.col("marked").alias("open_count"),
            F.when(F.col("layer") == "silver", F.zeroifnull("failed")).alias(
                "rule_failures"
            ),
        )
    )


def mart_account_master_all(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh only the streaming pipeline's account master: every cleaned account ever seen, with any details.

    An open version is the latest cleaned row for its key, so the history tables are not needed. Their quality rules
    still apply: violating a 'fail' rule raises `RuleViolation` and leaves the stored mart unchanged.
    """
    lake = Lake(spark, source_dir, lake_dir)

    def read_latest_cleaned(entity: Entity, *columns: str) -> DataFrame:
        tracking = TRACKING[entity]
        valid_df = enforce_rules(
            to_upserts(entity, lake.source(entity)), tracking.rules, entity.name
        )
        return tracking.clean(
            get_latest_per_key(valid_df, tracking.keys, tracking.order)
        ).select(*columns)

    return ACCOUNT_MASTER_ALL.refresh(lake, read_latest_cleaned, STREAMED_GOLD)


def _count_table_rows(
    layer: str, name: str, df: DataFrame, condition: Column | None = None
) -> DataFrame:
    return df.select(
        F.lit(layer).alias("layer"),
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        (
            F.lit(None).cast("bigint") if condition is None else F.count_if(condition)
        ).alias("marked"),
    )
