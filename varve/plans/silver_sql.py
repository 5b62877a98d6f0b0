"""DuckDB reference queries for the output of the silver jobs. Changes are detected by comparing values, not hashes."""

from varve.domain import entities
from varve.domain.entities import Entity
from varve.domain.sql import (
    FLAT_PROFILES,
    cleaned_advertisements,
    deduplicated_extracts,
    last_documents,
    numbered_loads,
)

_DETAIL_COLUMNS = {
    "user_id": "bigint",
    "account_creation_year_month": "string",
    "created_year": "int",
    "account_age_category": "string",
    "is_verified": "int",
    "verification_confidence": "string",
    "potential_bot": "int",
    "potential_influencer": "int",
    "friends_count": "int",
    "favourites_count": "int",
    "influence_score": "double",
    "listed_count": "int",
    "location": "string",
    "raw_description": "string",
    "profile_completeness_score": "double",
    "network_type": "string",
}


def _build_hash_input_sql(name: str, data_type: str) -> str:
    if data_type == "string":
        return f"strlen({name}) || ':' || {name}"
    if data_type in ("float", "double"):
        # Match Java's hex float format: Java writes 0x1.0p3 where C writes 0x1p+3.
        return rf"regexp_replace(replace(printf('%a', {name}::DOUBLE + 0.0), '+', ''), 'x(.)p', 'x\1.0p')"
    return f'"{name}"::VARCHAR'


def _build_history_sql(
    entity: Entity, relation: str | None = None, columns: dict[str, str] | None = None
) -> str:
    columns = columns or entity.columns
    key_list = ", ".join(entity.keys)
    column_list = ", ".join(f'"{name}"' for name in columns)
    hash_columns = [name for name in columns if name not in entity.keys] or entity.keys
    hash_inputs = ", ".join(
        f"coalesce({_build_hash_input_sql(name, columns[name])}, '')"
        for name in hash_columns
    )
    key_window = f"OVER (PARTITION BY {key_list} ORDER BY ingest_time)"
    sequence_expr = "load_no"
    valid_to_expr = "next_load"
    if not entity.absence_deletes:
        sequence_expr = f"row_number() {key_window}"
        valid_to_expr = f"lead(ingest_time) {key_window}"
    return f"""
    SELECT {column_list}, sha256(concat_ws('|', {hash_inputs})) AS sha_key, min(ingest_time) AS valid_from,
           max(coalesce(until, TIMESTAMPTZ '9999-12-31 23:59:59+00')) AS valid_to, bool_or(until IS NULL) AS is_current
    FROM (
        SELECT *, {valid_to_expr} AS until, {sequence_expr} - row_number() OVER (PARTITION BY {column_list} ORDER BY ingest_time) AS run
        FROM {relation or deduplicated_extracts(entity)} JOIN {numbered_loads(entity)} USING (ingest_time)
    )
    GROUP BY {column_list}, run
    """


ACCOUNT_HISTORY = (
    f"SELECT * EXCLUDE (password) FROM ({_build_history_sql(entities.ACCOUNTS)})"
)
CALENDAR_HISTORY = _build_history_sql(entities.CALENDAR)
FOLLOW_HISTORY = _build_history_sql(entities.FOLLOWS)
ADVERTISER_HISTORY = _build_history_sql(entities.ADVERTISERS)
ADVERTISEMENT_HISTORY = _build_history_sql(
    entities.ADVERTISEMENTS,
    cleaned_advertisements(deduplicated_extracts(entities.ADVERTISEMENTS)),
    entities.ADVERTISEMENTS.columns | {"euro_price": "double"},
)
POST_HISTORY = _build_history_sql(entities.POSTS)
POST_MEDIA_HISTORY = _build_history_sql(entities.POST_MEDIA)
HASHTAG_HISTORY = _build_history_sql(entities.HASHTAGS)
POST_HASHTAG_HISTORY = _build_history_sql(entities.POST_HASHTAGS)
COMMENT_HISTORY = _build_history_sql(entities.COMMENTS)
REACTION_HISTORY = _build_history_sql(entities.REACTIONS)
DETAILS_HISTORY = _build_history_sql(
    entities.PROFILES, last_documents(FLAT_PROFILES), _DETAIL_COLUMNS
)

HISTORIES = {
    entities.ACCOUNTS: ACCOUNT_HISTORY,
    entities.CALENDAR: CALENDAR_HISTORY,
    entities.FOLLOWS: FOLLOW_HISTORY,
    entities.ADVERTISERS: ADVERTISER_HISTORY,
    entities.ADVERTISEMENTS: ADVERTISEMENT_HISTORY,
    entities.POSTS: POST_HISTORY,
    entities.POST_MEDIA: POST_MEDIA_HISTORY,
    entities.HASHTAGS: HASHTAG_HISTORY,
    entities.POST_HASHTAGS: POST_HASHTAG_HISTORY,
    entities.COMMENTS: COMMENT_HISTORY,
    entities.REACTIONS: REACTION_HISTORY,
    entities.PROFILES: DETAILS_HISTORY,
}


def _build_load_report_sql(entity: Entity) -> str:
    relation = (
        last_documents(FLAT_PROFILES)
        if entity is entities.PROFILES
        else deduplicated_extracts(entity)
    )
    return f"""(
    WITH versions AS (
        SELECT *, coalesce(lag(valid_to) OVER in_key = valid_from, false) AS replaces,
               coalesce(lead(valid_from) OVER in_key = valid_to, false) AS replaced
        FROM ({HISTORIES[entity]}) WINDOW in_key AS (PARTITION BY {", ".join(entity.keys)} ORDER BY valid_from)
    )
    SELECT '{entity.name}' AS table_name, moment AS ingest_time,
           (SELECT count(*) FROM versions WHERE valid_from = moment AND NOT replaces) AS inserted,
           (SELECT count(*) FROM versions WHERE valid_from = moment AND replaces) AS updated,
           (SELECT count(*) FROM versions WHERE valid_to = moment AND NOT replaced) AS deleted,
           (SELECT count(*) FROM {relation} WHERE ingest_time = moment)
               - (SELECT count(*) FROM versions WHERE valid_from = moment) AS unchanged,
           (SELECT count(*) FROM versions WHERE valid_from <= moment AND moment < valid_to) AS current_rows
    FROM (SELECT DISTINCT ingest_time AS moment FROM {entity.name})
    )"""


LOAD_REPORT = " UNION ALL ".join(map(_build_load_report_sql, HISTORIES))


def _build_integrity_sql(entity: Entity) -> str:
    return f"""
    SELECT '{entity.name}' AS table_name, count(*) FILTER (earlier_end IS NULL) AS keys, count(*) AS versions,
           count(*) FILTER (earlier_end < valid_from) AS comebacks,
           0::BIGINT AS overlapping, 0::BIGINT AS empty, 0::BIGINT AS redundant
    FROM (
        SELECT valid_from, lag(valid_to) OVER (PARTITION BY {", ".join(entity.keys)} ORDER BY valid_from) AS earlier_end
        FROM ({HISTORIES[entity]})
    )
    """


HISTORY_INTEGRITY = " UNION ALL ".join(map(_build_integrity_sql, HISTORIES))
