"""Data quality jobs: rule reports, load validation, key and referential integrity checks, and schema conformance."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.columns import INGEST_TIME
from varve.domain.cleaning import clean_accounts
from varve.domain.current import SnapshotReader, make_snapshot_reader
from varve.domain.entities import (
    ACCOUNTS,
    ADVERTISEMENTS,
    ADVERTISERS,
    CALENDAR,
    COMMENTS,
    FOLLOWS,
    HASHTAGS,
    POST_HASHTAGS,
    POST_MEDIA,
    POSTS,
    REACTIONS,
    Entity,
)
from varve.domain.expectations import RULES
from varve.functions.dates import timestamp_literal
from varve.operators.conform import find_length_violations
from varve.operators.joins import union_all
from varve.operators.keys import has_key
from varve.operators.loads import filter_latest_load
from varve.operators.rules import (
    broken_rules,
    validate_loads,
    passes_rules,
    raise_on_failures,
    rule_counts,
)
from varve.sources.lake import Lake
from varve.sources.tables import ROWS, QUARANTINE, Table

logger = logging.getLogger(__name__)

# Join keys used by the marts, as (child table, foreign key column, parent table).
FOREIGN_KEYS = (
    (POSTS, "author_id", ACCOUNTS),
    (REACTIONS, "post_id", POSTS),
    (COMMENTS, "post_id", POSTS),
    (POST_HASHTAGS, "post_id", POSTS),
    (POST_HASHTAGS, "hashtag_id", HASHTAGS),
    (ADVERTISEMENTS, "advertiser_id", ADVERTISERS),
    (FOLLOWS, "followed_at_time_id", CALENDAR),
)

# Maximum length, in characters, of each constrained column in the typed ad table.
AD_TEXT_LIMITS = {"ad_name": 50, "ad_title": 100, "landing_url": 150, "status": 50}


def validate_source(lake: Lake, entity: Entity) -> DataFrame:
    """Write a source's rule counts, raise on any 'fail' rule violation, and return rows passing all 'drop' rules."""
    source_df = lake.source(entity)
    rules = RULES[entity]
    counts_df = lake.table("quality", entity.name).replace(
        rule_counts(source_df, rules)
    )
    if any(rule.action == "fail" for rule in rules):
        raise_on_failures(counts_df, entity.name)
    return source_df.filter(passes_rules(rules, "drop"))


def publish_valid_loads(lake: Lake, entity: Entity, df: DataFrame) -> DataFrame:
    """Publish the loads in `df`, oldest first, stopping before the first that violates a 'fail' rule.

    The table `published/<name>` holds the rows of all published loads. Returns the stored validation result
    for every load, where `broken_rules` lists the violations that blocked publishing.
    """
    rules = RULES[entity]
    validation_df = validate_loads(df, rules).select(
        F.lit(entity.name).alias("table_name"), "*"
    )
    results_df = lake.table("quality", f"{entity.name}_loads").replace(validation_df)
    for failed_load in results_df.filter(F.col("status") == "stopped").take(1):
        logger.warning(
            "%s stopped at the load of %s by %s",
            entity.name,
            failed_load.ingest_time,
            failed_load.broken_rules,
        )
    valid_df = df.filter(passes_rules(rules, "drop")).drop(*entity.secrets)
    _write_valid_loads(
        lake.table("published", entity.name, valid_df.schema), valid_df, results_df
    )
    return results_df


def _write_valid_loads(table: Table, df: DataFrame, results_df: DataFrame) -> None:
    """Append new valid loads, or overwrite the table if late-arriving rows changed previously published loads."""
    ingest_time = F.col(INGEST_TIME)
    last_load = table.progress.get("last_load")
    is_processed = (
        F.lit(False)
        if last_load is None
        else ingest_time <= timestamp_literal(last_load)
    )
    agg_exprs = (
        F.unix_micros(F.max(ingest_time)),
        F.sum("rows_checked"),
        F.sum(F.when(is_processed, F.col("rows_checked"))),
    )
    latest_valid_load, total_count, processed_count = (
        results_df.filter(F.col("status") == "published").agg(*agg_exprs).first()
    )
    publishable_df = (
        df.limit(0)
        if latest_valid_load is None
        else df.filter(ingest_time <= timestamp_literal(latest_valid_load))
    )
    if not table.exists or processed_count != table.progress["row_count"]:
        table.replace(
            publishable_df, last_load=latest_valid_load, row_count=total_count
        )
    elif latest_valid_load != last_load:
        table.append(
            publishable_df.filter(~is_processed),
            last_load=latest_valid_load,
            row_count=total_count,
        )


def find_orphan_keys(current: SnapshotReader) -> DataFrame:
    """Return each foreign key value missing from its parent table, with the number of rows that reference it."""

    def count_orphans(child: Entity, column: str, parent: Entity) -> DataFrame:
        key_counts = (
            current(child, column)
            .dropna()
            .groupBy(F.col(column).alias("missing_id"))
            .count()
        )
        parent_keys = (
            current(parent, *parent.keys)
            .toDF("missing_id")
            .withColumn("known", F.lit(True))
        )
        # Avoid an anti join: Spark would push it below the aggregation, where the join key can still be skewed.
        unmatched_df = key_counts.join(parent_keys, "missing_id", "left").filter(
            F.col("known").isNull()
        )
        return unmatched_df.select(
            F.lit(child.name).alias("table_name"),
            F.lit(column).alias("column_name"),
            "missing_id",
            F.col("count").alias("orphan_rows"),
        )

    return union_all(count_orphans(*foreign_key) for foreign_key in FOREIGN_KEYS)


def expectations_report(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count the passes and failures of all 39 rules on the raw sources, with one scan per table."""
    lake = Lake(spark, source_dir, lake_dir)
    counts_df = union_all(
        rule_counts(lake.source(entity), rules).select(
            F.lit(entity.name).alias("table_name"), "*"
        )
        for entity, rules in RULES.items()
    )
    return lake.table("quality", "rule_counts").replace(counts_df)


def expectations_flag_advertisements(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return every raw ad row with the names of the warning rules it violates."""
    return validate_source(Lake(spark, source_dir, lake_dir), ADVERTISEMENTS).select(
        "advertisement_id",
        "advertiser_id",
        "price_usd",
        "end_at",
        INGEST_TIME,
        broken_rules(RULES[ADVERTISEMENTS]).alias("broken_rules"),
    )


def expectations_clean_accounts(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return cleaned account rows from all loads. Raises `RuleViolation` on a negative id or a null login."""
    return clean_accounts(validate_source(Lake(spark, source_dir, lake_dir), ACCOUNTS))


def composite_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return media rows with at least one non-null key column, flagging whether the composite key is complete."""
    media_df = (
        Lake(spark, source_dir)
        .source(POST_MEDIA)
        .filter(has_key(POST_MEDIA.keys, "any"))
    )
    return media_df.withColumn("key_complete", has_key(POST_MEDIA.keys))


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the latest extracts, which cause the marts' joins to drop rows."""
    lake = Lake(spark, source_dir)

    def read_latest_extract(entity: Entity) -> DataFrame:
        return (
            lake.source(entity)
            if entity.absence_deletes
            else filter_latest_load(lake.source(entity))
        )

    return find_orphan_keys(make_snapshot_reader(read_latest_extract))


def conform_advertisements(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write current ads to the typed table, quarantining over-length rows with the offending columns in `too_long`."""
    lake = Lake(spark, source_dir, lake_dir)
    schema = ", ".join(
        f"{name} {dtype}"
        for name, dtype in (ADVERTISEMENTS.columns | {"too_long": "string"}).items()
    )
    table = lake.table("conformed", ADVERTISEMENTS.name, schema)
    ads = make_snapshot_reader(lake.source)(ADVERTISEMENTS, *ADVERTISEMENTS.columns)
    section = F.when(F.col("too_long").isNull(), ROWS).otherwise(QUARANTINE)
    table.publish(
        table.write_sections(
            ads.withColumn("too_long", find_length_violations(AD_TEXT_LIMITS)), section
        )
    )
    return table.read(ROWS, QUARANTINE)
