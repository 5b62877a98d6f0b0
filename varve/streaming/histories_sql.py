"""DuckDB SQL for the expected streaming SCD Type 2 histories after all input is applied."""

from collections.abc import Sequence

from varve.domain import entities
from varve.domain.entities import Entity
from varve.domain.sql import (
    STREAMING_PROFILES,
    cleaned_accounts,
    cleaned_advertisements,
    deduplicated_extracts,
    last_documents,
)
from varve.streaming.change_feed_sql import REACTION_CHANGES


def build_scd2_query(source_sql: str, keys: Sequence[str], tracked_columns: str) -> str:
    """Build a query that collapses each key's consecutive rows with equal `tracked_columns` into one version.

    Each version has the values of the latest row in its run and the validity period of the whole run.
    """
    key_columns = ", ".join(keys)
    return f"""
    SELECT * EXCLUDE (ingest_time, run), lead(valid_from) OVER (PARTITION BY {key_columns} ORDER BY valid_from) AS valid_to
    FROM (
        SELECT *, min(ingest_time) OVER in_run AS valid_from
        FROM (
            SELECT *, row_number() OVER (PARTITION BY {key_columns} ORDER BY ingest_time)
                      - row_number() OVER (PARTITION BY {key_columns}, {tracked_columns} ORDER BY ingest_time) AS run
            FROM {source_sql}
        )
        WINDOW in_run AS (PARTITION BY {key_columns}, {tracked_columns}, run)
        QUALIFY ingest_time = max(ingest_time) OVER in_run
    )
    """


def _versions(
    entity: Entity, tracked_columns: str | None = None, cleaned: str | None = None
) -> str:
    source_sql = (
        f"(SELECT * REPLACE ({cleaned}) FROM {deduplicated_extracts(entity)})"
        if cleaned
        else deduplicated_extracts(entity)
    )
    return build_scd2_query(
        source_sql, entity.keys, tracked_columns or ", ".join(entity.columns)
    )


ACCOUNT_VERSIONS = build_scd2_query(
    cleaned_accounts(deduplicated_extracts(entities.ACCOUNTS)),
    entities.ACCOUNTS.keys,
    "account_name, is_group, first_name, last_name, display_name",
)
FOLLOW_VERSIONS = _versions(entities.FOLLOWS, "followed_at_time_id, status")
ADVERTISER_VERSIONS = _versions(
    entities.ADVERTISERS,
    cleaned="replace(destination_group, '_', ' ') AS destination_group, "
    "regexp_replace(billing_account_code, '[^0-9]', ' ', 'g') AS billing_account_code",
)
ADVERTISEMENT_VERSIONS = build_scd2_query(
    cleaned_advertisements(deduplicated_extracts(entities.ADVERTISEMENTS)),
    entities.ADVERTISEMENTS.keys,
    ", ".join(entities.ADVERTISEMENTS.values),
)
POST_VERSIONS = _versions(
    entities.POSTS,
    "post_text, author_id, visibility, created_at_time, reply_to_post_time",
    "trim(post_text, ' ') AS post_text, nullif(visibility, 'n/d') AS visibility",
)
POST_MEDIA_VERSIONS = build_scd2_query(
    deduplicated_extracts(entities.POST_MEDIA, ["media_id"]),
    ["media_id"],
    "post_id, media_type, media_storage, duration_sec",
)
HASHTAG_VERSIONS = _versions(
    entities.HASHTAGS, cleaned="trim(tag_text, ' ') AS tag_text"
)
POST_HASHTAG_VERSIONS = _versions(entities.POST_HASHTAGS)
COMMENT_VERSIONS = _versions(
    entities.COMMENTS,
    "comment_text, status",
    "trim(comment_text, ' ') AS comment_text, nullif(status, 'n/d') AS status, is_image::INT AS is_image",
)
REACTION_VERSIONS = _versions(
    entities.REACTIONS, "reaction_type", "nullif(reaction_type, 'n/d') AS reaction_type"
)
DETAILS_VERSIONS = build_scd2_query(
    last_documents(STREAMING_PROFILES),
    entities.PROFILES.keys,
    "account_age_category, is_verified, verification_confidence, potential_bot, potential_influencer, friends_count, "
    "listed_count, location, raw_description, profile_completeness_score, network_type",
)

VERSIONS = {
    entities.ACCOUNTS: ACCOUNT_VERSIONS,
    entities.FOLLOWS: FOLLOW_VERSIONS,
    entities.ADVERTISERS: ADVERTISER_VERSIONS,
    entities.ADVERTISEMENTS: ADVERTISEMENT_VERSIONS,
    entities.POSTS: POST_VERSIONS,
    entities.POST_MEDIA: POST_MEDIA_VERSIONS,
    entities.HASHTAGS: HASHTAG_VERSIONS,
    entities.POST_HASHTAGS: POST_HASHTAG_VERSIONS,
    entities.COMMENTS: COMMENT_VERSIONS,
    entities.REACTIONS: REACTION_VERSIONS,
    entities.PROFILES: DETAILS_VERSIONS,
}

_AFTER_IMAGES = f"""(
    SELECT * EXCLUDE (change_type, commit_version, commit_timestamp), change_type = 'delete' AS gone,
           commit_timestamp AS ingest_time
    FROM ({REACTION_CHANGES}) WHERE change_type <> 'update_preimage'
)"""

REACTION_VERSIONS_WITH_DELETES = f"""
SELECT * EXCLUDE (gone) FROM ({build_scd2_query(_AFTER_IMAGES, ["reaction_id"], "reaction_type, gone")}) WHERE NOT gone
"""
