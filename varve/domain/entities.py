"""Schemas and business keys of the source tables.

Eleven tables arrive as repeated full extracts of a relational database; the rows that share an
`ingest_time` form one extract, or load. The twelfth is an append-only feed of JSON profile documents.
This module also defines the accounts CDC log and the history table from a legacy loader.
"""

from dataclasses import dataclass

from varve.columns import INGEST_TIME


@dataclass(frozen=True, eq=False)
class Entity:
    """A source table. `columns` maps names to types in schema order, excluding the trailing `ingest_time`.

    `secrets` lists sensitive columns that are never propagated past the bronze layer.
    `absence_deletes` controls whether a key missing from a load is treated as deleted.
    `position` lists the ordering columns, if any, that identify a key's last row within a load.
    `in_loads` is false for tables that have no `ingest_time` column.
    """

    name: str
    keys: tuple[str, ...]
    columns: dict[str, str]
    secrets: tuple[str, ...] = ()
    absence_deletes: bool = True
    position: tuple[str, ...] = ()
    in_loads: bool = True

    @property
    def values(self) -> list[str]:
        return [name for name in self.columns if name not in self.keys]

    @property
    def schema(self) -> str:
        columns = self.columns | ({INGEST_TIME: "timestamp"} if self.in_loads else {})
        return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


ACCOUNTS = Entity(
    "account_user",
    keys=("account_id",),
    columns={
        "account_id": "bigint",
        "account_name": "string",
        "is_group": "boolean",
        "first_name": "string",
        "last_name": "string",
        "display_name": "string",
        "profile_url": "string",
        "profile_image_storage": "string",
        "profile_baner_storage": "string",
        "login": "string",
        "password": "string",
        "second_mail": "string",
    },
    secrets=("password",),
)

CALENDAR = Entity(
    "time_dim",
    keys=("time_id",),
    columns={
        "time_id": "bigint",
        "date": "date",
        "year": "int",
        "month": "int",
        "day": "int",
        "quarter": "int",
        "week_number": "int",
        "half_year": "int",
    },
)

FOLLOWS = Entity(
    "follow_relationship",
    keys=("follower_account_id", "followed_account_id"),
    columns={
        "follower_account_id": "bigint",
        "followed_account_id": "bigint",
        "followed_at_time_id": "bigint",
        "status": "string",
        "source": "string",
    },
    absence_deletes=False,
)

ADVERTISERS = Entity(
    "advertisers",
    keys=("advertiser_id",),
    columns={
        "advertiser_id": "bigint",
        "advertiser_name": "string",
        "destination_group": "string",
        "billing_account_code": "string",
        "billing_status": "string",
    },
)

ADVERTISEMENTS = Entity(
    "advertisements",
    keys=("advertisement_id",),
    columns={
        "advertisement_id": "bigint",
        "advertiser_id": "bigint",
        "ad_name": "string",
        "ad_title": "string",
        "price_usd": "float",
        "pricing_model": "string",
        "start_at": "bigint",
        "end_at": "bigint",
        "ad_text": "string",
        "landing_url": "string",
        "status": "string",
        "created_at_time": "bigint",
    },
)

POSTS = Entity(
    "posts",
    keys=("post_id",),
    columns={
        "post_id": "bigint",
        "post_text": "string",
        "author_id": "bigint",
        "visibility": "string",
        "created_at_time": "bigint",
        "reply_to_post_time": "bigint",
        "language_code": "string",
        "advertisement_id": "bigint",
        "is_deleted": "boolean",
    },
)

POST_MEDIA = Entity(
    "post_media",
    keys=("media_id", "post_id"),
    columns={
        "media_id": "bigint",
        "post_id": "bigint",
        "media_type": "string",
        "media_storage": "string",
        "duration_sec": "double",
    },
)

HASHTAGS = Entity(
    "hashtags",
    keys=("hashtag_id",),
    columns={"hashtag_id": "bigint", "tag_text": "string", "first_use_time": "bigint"},
)

POST_HASHTAGS = Entity(
    "post_hashtag",
    keys=("post_id", "hashtag_id"),
    columns={"post_id": "bigint", "hashtag_id": "bigint"},
)

COMMENTS = Entity(
    "post_comments",
    keys=("comment_id",),
    columns={
        "comment_id": "bigint",
        "author_account_id": "bigint",
        "post_id": "bigint",
        "created_at_time": "bigint",
        "comment_text": "string",
        "status": "string",
        "is_image": "boolean",
    },
)

REACTIONS = Entity(
    "reactions",
    keys=("reaction_id",),
    columns={
        "reaction_id": "bigint",
        "reacted_at_time": "bigint",
        "account_id": "bigint",
        "post_id": "bigint",
        "reaction_type": "string",
    },
)

PROFILES = Entity(
    "account_details",
    keys=("user_id",),
    columns={
        "user_id": "bigint",
        "file_name": "string",
        "doc_no": "bigint",
        "doc": "string",
    },
    absence_deletes=False,
    position=("file_name", "doc_no"),
)

ACCOUNT_CHANGES = Entity(
    "account_user_changes",
    keys=ACCOUNTS.keys,
    columns={
        **ACCOUNTS.columns,
        "log_position": "bigint",
        "sequence_no": "bigint",
        "operation": "int",
        "commit_time": "timestamp",
    },
    secrets=ACCOUNTS.secrets,
    in_loads=False,
)

INHERITED_HISTORY = Entity(
    "inherited_history",
    keys=("table_name", "key_1", "key_2"),
    columns={
        "version_id": "bigint",
        "table_name": "string",
        "key_1": "bigint",
        "key_2": "bigint",
        "sha_key": "string",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "is_current": "boolean",
    },
    in_loads=False,
)

EXTRACTS = (
    ACCOUNTS,
    CALENDAR,
    FOLLOWS,
    ADVERTISERS,
    ADVERTISEMENTS,
    POSTS,
    POST_MEDIA,
    HASHTAGS,
    POST_HASHTAGS,
    COMMENTS,
    REACTIONS,
)
SOURCES = (*EXTRACTS, PROFILES)
