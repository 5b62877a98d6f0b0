"""Audit jobs for change detection, point-in-time queries and deleted records.

Jobs use the stored histories in `lake_dir` if it is given. Otherwise, they compute results directly from the sources.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.columns import INGEST_TIME, IS_CURRENT, VALID_FROM, VALID_TO
from varve.domain.entities import ACCOUNTS, FOLLOWS, POSTS, PROFILES, REACTIONS, Entity
from varve.functions.hashing import concat_with_pipes
from varve.functions.text import concat_matching_names
from varve.operators.changes import classify_changes, differences
from varve.operators.keys import get_latest_per_key
from varve.operators.loads import materialize_load_sequence
from varve.operators.temporal import as_of, find_deleted_keys, temporal_join
from varve.plans.silver import build_history_view, merge_source
from varve.sources.lake import Lake

DEFAULT_AS_OF_TIME = datetime(2026, 2, 15, tzinfo=UTC)

_PERIOD_COLUMNS = (VALID_FROM, VALID_TO, IS_CURRENT)


def dedup_latest_reactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest record for each reaction across all loads."""
    return get_latest_per_key(Lake(spark, source_dir).source(REACTIONS), REACTIONS.keys)


def classify_post_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview a merge by returning the posts that the latest extract would insert, update or delete."""
    posts = Lake(spark, source_dir).source(POSTS)
    return classify_changes(posts, POSTS.keys, materialize_load_sequence(posts))


def row_hash_missed_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return account changes missed by the plain pipe-delimited row hash, with the names of the changed columns."""
    accounts = Lake(spark, source_dir).source(ACCOUNTS)
    before, after = F.col("before"), F.col("after")
    old_text, new_text = (
        concat_with_pipes([row[name] for name in ACCOUNTS.values])
        for row in (before, after)
    )
    changed_cols = concat_matching_names(
        {name: ~before[name].eqNullSafe(after[name]) for name in ACCOUNTS.values}
    )
    return (
        differences(accounts, ACCOUNTS.keys, materialize_load_sequence(accounts))
        .filter(before.isNotNull() & after.isNotNull() & (old_text == new_text))
        .select(
            "account_id",
            INGEST_TIME,
            F.sha2(new_text, 256).alias("plain_hash"),
            changed_cols.alias("changed_columns"),
        )
    )


def account_column_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count changed accounts per load and column, showing how many versions tracking each column would create."""
    accounts = Lake(spark, source_dir).source(ACCOUNTS)
    before, after = F.col("before"), F.col("after")
    changed_cols = (
        F.when(~before[name].eqNullSafe(after[name]), name) for name in ACCOUNTS.values
    )
    return (
        differences(accounts, ACCOUNTS.keys, materialize_load_sequence(accounts))
        .filter(before.isNotNull() & after.isNotNull())
        .select(INGEST_TIME, F.array_compact(F.array(*changed_cols)).alias("changed"))
        .withColumn("column_name", F.explode("changed"))
        .groupBy(INGEST_TIME, "column_name")
        .agg(
            F.count("*").alias("accounts"),
            F.count_if(F.size("changed") == 1).alias("sole_change"),
        )
    )


def history_current_follows(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return the current version of each follow with its `valid_from` timestamp."""
    return (
        _load_history(spark, source_dir, lake_dir, FOLLOWS)
        .filter(IS_CURRENT)
        .select(*FOLLOWS.columns, VALID_FROM)
    )


def history_posts_as_of(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    moment: datetime = DEFAULT_AS_OF_TIME,
) -> DataFrame:
    """Return a point-in-time snapshot of all posts as of `moment`."""
    return as_of(_load_history(spark, source_dir, lake_dir, POSTS), moment).select(
        *POSTS.columns, VALID_FROM, VALID_TO
    )


def history_deleted_accounts(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return accounts that were deleted from the source and not reinserted, with their deletion time."""
    return find_deleted_keys(
        _load_history(spark, source_dir, lake_dir, ACCOUNTS),
        ACCOUNTS.keys,
        ["account_name"],
    )


def history_account_lookup(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    account_id: int | None = None,
) -> DataFrame:
    """Return all versions of one account. Defaults to the smallest `account_id`."""
    if account_id is None:
        account_id = (
            Lake(spark, source_dir).source(ACCOUNTS).agg(F.min("account_id")).first()[0]
        )
    versions = _load_history(spark, source_dir, lake_dir, ACCOUNTS).filter(
        F.col("account_id") == account_id
    )
    return versions.select(
        "account_id", "account_name", "is_group", "display_name", *_PERIOD_COLUMNS
    )


def account_master_timeline(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Return each account's name and flags for every period in which its account and profile versions overlap."""
    accounts, profiles = (
        _load_history(spark, source_dir, lake_dir, entity)
        for entity in (ACCOUNTS, PROFILES)
    )
    return temporal_join(
        accounts.select("account_id", "account_name", "is_group", *_PERIOD_COLUMNS),
        profiles.select(
            F.col("user_id").alias("account_id"),
            "friends_count",
            "is_verified",
            "potential_bot",
            *_PERIOD_COLUMNS
        ),
        ACCOUNTS.keys,
    )


def _load_history(
    spark: SparkSession, source_dir: str, lake_dir: str | None, entity: Entity
) -> DataFrame:
    lake = Lake(spark, source_dir, lake_dir)
    return (
        merge_source(lake, entity).read()
        if lake_dir
        else build_history_view(lake, entity)
    )
