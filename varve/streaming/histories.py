"""Streaming SCD Type 2 histories. Each source is a stream of upserts, so missing rows are not treated as deletes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.columns import (
    CHANGE_TYPE,
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    REVISION,
    STANDS,
)
from varve.domain import cleaning
from varve.domain.entities import (
    ACCOUNTS,
    ADVERTISEMENTS,
    ADVERTISERS,
    COMMENTS,
    FOLLOWS,
    HASHTAGS,
    POST_HASHTAGS,
    POST_MEDIA,
    POSTS,
    PROFILES,
    REACTIONS,
    Entity,
)
from varve.domain.expectations import RULES
from varve.domain.profiles import flatten_streaming_profiles, parse_valid_profiles
from varve.operators.changes import DELETE, PREIMAGE
from varve.sources.lake import Lake
from varve.streaming.change_feed import refresh_change_feed
from varve.streaming.change_history import ChangeHistory, TrackingConfig

TRACKING: dict[Entity, TrackingConfig] = {
    ACCOUNTS: TrackingConfig(
        ACCOUNTS.keys,
        RULES[ACCOUNTS],
        cleaning.clean_accounts,
        tracked=("account_name", "is_group", "first_name", "last_name", "display_name"),
    ),
    FOLLOWS: TrackingConfig(
        FOLLOWS.keys, RULES[FOLLOWS], tracked=("followed_at_time_id", "status")
    ),
    ADVERTISERS: TrackingConfig(
        ADVERTISERS.keys, RULES[ADVERTISERS], cleaning.clean_advertisers
    ),
    ADVERTISEMENTS: TrackingConfig(
        ADVERTISEMENTS.keys, RULES[ADVERTISEMENTS], cleaning.clean_advertisements
    ),
    POSTS: TrackingConfig(
        POSTS.keys,
        RULES[POSTS],
        cleaning.clean_posts,
        tracked=(
            "post_text",
            "author_id",
            "visibility",
            "created_at_time",
            "reply_to_post_time",
        ),
    ),
    # Keyed by media_id only, so moving a file to another post creates a new version of the same record.
    POST_MEDIA: TrackingConfig(("media_id",), RULES[POST_MEDIA]),
    HASHTAGS: TrackingConfig(HASHTAGS.keys, RULES[HASHTAGS], cleaning.clean_hashtags),
    POST_HASHTAGS: TrackingConfig(POST_HASHTAGS.keys, RULES[POST_HASHTAGS]),
    COMMENTS: TrackingConfig(
        COMMENTS.keys,
        RULES[COMMENTS],
        cleaning.clean_comments,
        tracked=("comment_text", "status"),
    ),
    REACTIONS: TrackingConfig(
        REACTIONS.keys,
        RULES[REACTIONS],
        cleaning.clean_reactions,
        tracked=("reaction_type",),
    ),
    PROFILES: TrackingConfig(
        PROFILES.keys,
        order=PROFILES.position,
        omitted=PROFILES.position,
        tracked=(
            "account_age_category",
            "is_verified",
            "verification_confidence",
            "potential_bot",
            "potential_influencer",
            "friends_count",
            "listed_count",
            "location",
            "raw_description",
            "profile_completeness_score",
            "network_type",
        ),
    ),
}

# Use the latest revision per key and load. That revision may retract the change, leaving no row to apply.
REACTION_FEED_TRACKING = TrackingConfig(
    REACTIONS.keys,
    order=(REVISION, STANDS),
    clean=lambda changes: changes.filter(STANDS),
    tracked=("reaction_type",),
    sequence=COMMIT_TIMESTAMP,
    deletes=f"{CHANGE_TYPE} = '{DELETE}'",
    omitted=(CHANGE_TYPE, COMMIT_VERSION, REVISION, STANDS),
)


def to_upserts(entity: Entity, source: DataFrame) -> DataFrame:
    """Return source rows as flat upserts, parsing and flattening profile documents."""
    return (
        flatten_streaming_profiles(parse_valid_profiles(source))
        if entity is PROFILES
        else source
    )


def sync_source_history(lake: Lake, entity: Entity) -> ChangeHistory:
    """Apply unprocessed source files to the entity's history and return it."""
    changes = to_upserts(entity, lake.source_stream(entity))
    history = ChangeHistory(lake, entity.name, changes, TRACKING[entity])
    history.consume(changes)
    return history


def _versions(
    spark: SparkSession, source_dir: str, lake_dir: str | None, entity: Entity
) -> DataFrame:
    return sync_source_history(
        Lake(spark, source_dir, lake_dir), entity
    ).versions.read()


def stream_account_user_history(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build account history, versioned on name or group flag changes. A negative ID or null login fails the job."""
    return _versions(spark, source_dir, lake_dir, ACCOUNTS)


def stream_account_details_history(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build profile history, versioned on changes to any attribute except the creation month."""
    return _versions(spark, source_dir, lake_dir, PROFILES)


def stream_follow_relationship_history(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build follow history, versioned on date or status changes. The source is updated in place."""
    return _versions(spark, source_dir, lake_dir, FOLLOWS)


def stream_advertisers_history(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build advertiser history, versioned on any change to the cleaned values."""
    return _versions(spark, source_dir, lake_dir, ADVERTISERS)


def stream_advertisements_history(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build ad history with accents removed and prices in euros, versioned on any change to the cleaned values."""
    return _versions(spark, source_dir, lake_dir, ADVERTISEMENTS)


def stream_posts_history(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build post history, versioned on edits. The language, ad and deletion flag are updated in place."""
    return _versions(spark, source_dir, lake_dir, POSTS)


def stream_post_media_history(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build media file history, versioned on any change, including moves between posts."""
    return _versions(spark, source_dir, lake_dir, POST_MEDIA)


def stream_hashtags_history(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build hashtag history, versioned on any change, ignoring leading and trailing spaces."""
    return _versions(spark, source_dir, lake_dir, HASHTAGS)


def stream_post_hashtag_history(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build post-hashtag history with one row per link, valid from when it was first seen."""
    return _versions(spark, source_dir, lake_dir, POST_HASHTAGS)


def stream_post_comments_history(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build comment history, versioned on text or status changes."""
    return _versions(spark, source_dir, lake_dir, COMMENTS)


def stream_reactions_history(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build reaction history, versioned on reaction type changes."""
    return _versions(spark, source_dir, lake_dir, REACTIONS)


def stream_apply_changes_with_deletes(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build reaction history from the change feed, so deleting a reaction closes its current version."""
    lake = Lake(spark, source_dir, lake_dir)
    changes = (
        refresh_change_feed(lake, REACTIONS)
        .stream()
        .filter(F.col(CHANGE_TYPE) != PREIMAGE)
    )
    return ChangeHistory(
        lake, "reactions_with_deletes", changes, REACTION_FEED_TRACKING
    ).consume(changes)
