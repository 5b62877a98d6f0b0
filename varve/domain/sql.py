"""DuckDB reference SQL for deduplicating, snapshotting, cleaning and flattening the source tables.

The `*_sql` modules define each job's expected output in plain SQL, over views named after the source
tables. Tests compare job output against these queries. Every query here is a parenthesised subquery.
"""

from collections.abc import Sequence

from varve.domain.entities import Entity


def deduplicated_extracts(entity: Entity, keys: Sequence[str] = ()) -> str:
    """Build SQL that drops null keys and keeps the highest-sorting row per key in each extract."""
    keys = keys or entity.keys
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    order_by = ", ".join(f'"{name}" DESC NULLS LAST' for name in entity.columns)
    return f"""(
        SELECT * FROM {entity.name} WHERE {keys_not_null}
        QUALIFY row_number() OVER (PARTITION BY {", ".join(keys)}, ingest_time ORDER BY {order_by}) = 1
    )"""


def latest_snapshot(entity: Entity, at: str = "infinity") -> str:
    """Build SQL for the deduplicated rows of the latest extract as of `at` (inclusive)."""
    max_ingest_time = f"SELECT max(ingest_time) FROM {entity.name} WHERE ingest_time <= TIMESTAMPTZ '{at}'"
    return f"(SELECT * FROM {deduplicated_extracts(entity)} WHERE ingest_time = ({max_ingest_time}))"


def latest_per_key(relation: str, keys: Sequence[str]) -> str:
    """Build SQL for the latest row per key. The input must be unique per key and load."""
    return f"(SELECT * FROM {relation} QUALIFY ingest_time = max(ingest_time) OVER (PARTITION BY {', '.join(keys)}))"


def last_documents(profiles: str) -> str:
    """Build SQL for each account's last document in each load."""
    return f"""(
        SELECT * EXCLUDE (file_name, doc_no) FROM {profiles} WHERE user_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id, ingest_time ORDER BY file_name DESC, doc_no DESC) = 1
    )"""


def numbered_loads(entity: Entity) -> str:
    """Build SQL that lists each load with its sequence number and the next load's timestamp."""
    return f"""(
        SELECT ingest_time, row_number() OVER (ORDER BY ingest_time) AS load_no,
               lead(ingest_time) OVER (ORDER BY ingest_time) AS next_load
        FROM (SELECT DISTINCT ingest_time FROM {entity.name})
    )"""


def cleaned_accounts(relation: str) -> str:
    return f"""(
        SELECT * EXCLUDE (password) REPLACE (
            trim(account_name, ' ') AS account_name, is_group::INT AS is_group,
            nullif(trim(first_name, ' '), 'n/d') AS first_name, nullif(trim(last_name, ' '), 'n/d') AS last_name,
            nullif(trim(display_name, ' '), 'n/d') AS display_name, trim(profile_url, ' ') AS profile_url,
            trim(profile_image_storage, ' ') AS profile_image_storage,
            trim(profile_baner_storage, ' ') AS profile_baner_storage)
        FROM {relation}
    )"""


def cleaned_advertisements(relation: str) -> str:
    accent_map = "'ąćęłńóśźżñáéíúüĄĆĘŁŃÓŚŹŻÑÁÉÍÚÜ', 'acelnoszznaeiuuACELNOSZZNAEIUU'"
    return f"""(
        SELECT * REPLACE (
            translate(replace(ad_name, '_', ' '), {accent_map}) AS ad_name, translate(ad_title, {accent_map}) AS ad_title,
            nullif(pricing_model, 'n/d') AS pricing_model, translate(ad_text, {accent_map}) AS ad_text),
            price_usd::DOUBLE * 0.9 AS euro_price
        FROM {relation}
    )"""


def _json_field(path: str, json_types: str, data_type: str) -> str:
    value = f"try_cast(doc ->> '$.{path}' AS {data_type})"
    return f"CASE WHEN json_type(doc, '$.{path}') IN ({json_types}) THEN {value} END"


def _json_text(path: str) -> str:
    return _json_field(path, "'VARCHAR'", "VARCHAR")


def _json_integer(path: str) -> str:
    return _json_field(path, "'BIGINT', 'UBIGINT'", "INT")


def _json_number(path: str) -> str:
    return _json_field(path, "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")


def _json_text_or_integer(path: str) -> str:
    return _json_field(path, "'VARCHAR', 'BIGINT', 'UBIGINT'", "VARCHAR")


def _json_integer_or_digits(path: str) -> str:
    digits = f"CASE WHEN regexp_full_match({_json_text(path)}, '[0-9]+') THEN try_cast({_json_text(path)} AS INT) END"
    return f"coalesce({_json_integer(path)}, {digits})"


def _json_boolean(path: str) -> str:
    raw_json = f"(doc -> '$.{path}')::VARCHAR"
    return f"CASE WHEN {raw_json} IN ('true', '1') THEN true WHEN {raw_json} IN ('false', '0') THEN false END"


def _json_object(path: str, **field_exprs: str) -> str:
    fields = ", ".join(f"'{name}': {value}" for name, value in field_exprs.items())
    return f"CASE WHEN json_type(doc, '$.{path}') = 'OBJECT' THEN {{{fields}}} END"


_AGE = "accountMetadata.accountAge"
_VERIFICATION = "accountMetadata.verificationStatus"
_INFLUENCE = "networkFeatures.influenceIndicators"

_ACCOUNT_METADATA = _json_object(
    "accountMetadata",
    accountAge=_json_object(
        _AGE,
        createdYear=_json_text_or_integer(f"{_AGE}.createdYear"),
        createdMonth=_json_text_or_integer(f"{_AGE}.createdMonth"),
        accountAgeCategory=_json_text(f"{_AGE}.accountAgeCategory"),
    ),
    verificationStatus=_json_object(
        _VERIFICATION,
        isVerified=_json_boolean(f"{_VERIFICATION}.isVerified"),
        verificationConfidence=_json_text(f"{_VERIFICATION}.verificationConfidence"),
    ),
)
_ANALYTICS_FLAGS = _json_object(
    "analyticsFlags",
    potentialBot=_json_boolean("analyticsFlags.potentialBot"),
    potentialInfluencer=_json_boolean("analyticsFlags.potentialInfluencer"),
)
_PROFILE_ANALYSIS = _json_object(
    "profileAnalysis",
    profileCompletenessScore=_json_number("profileAnalysis.profileCompletenessScore"),
)
_NETWORK_FEATURES = _json_object(
    "networkFeatures",
    networkType=_json_text("networkFeatures.networkType"),
    influenceIndicators=_json_object(
        _INFLUENCE, influenceScore=_json_number(f"{_INFLUENCE}.influenceScore")
    ),
)

VALID_DOCUMENTS = """(
    SELECT * FROM (SELECT * REPLACE (CASE WHEN json_valid(doc) THEN doc END AS doc) FROM account_details)
    WHERE json_type(doc) = 'OBJECT'
)"""

NESTED_PROFILES = f"""(
    SELECT user_id, file_name, doc_no, {_json_integer("friendsCount")} AS friends_count,
           {_json_integer("favouritesCount")} AS favourites_count, {_json_integer("listedCount")} AS listed_count,
           {_json_text("location")} AS location, {_json_text("rawDescription")} AS raw_description,
           {_ACCOUNT_METADATA} AS account_metadata, {_ANALYTICS_FLAGS} AS analytics_flags,
           {_PROFILE_ANALYSIS} AS profile_analysis, {_NETWORK_FEATURES} AS network_features, ingest_time,
           {_json_integer_or_digits(f"{_AGE}.createdYear")} AS created_year,
           {_json_integer_or_digits(f"{_AGE}.createdMonth")} AS created_month
    FROM {VALID_DOCUMENTS}
)"""

_UNNESTED_PROFILES = f"""(
    SELECT user_id, file_name, doc_no,
           CASE WHEN created_year BETWEEN 1 AND 9999 AND created_month BETWEEN 1 AND 12
                THEN printf('%04d-%02d', created_year, created_month) END AS account_creation_year_month,
           created_year, replace(account_metadata.accountAge.accountAgeCategory, '_', ' ') AS account_age_category,
           account_metadata.verificationStatus.isVerified AS is_verified,
           account_metadata.verificationStatus.verificationConfidence AS verification_confidence,
           analytics_flags.potentialBot AS potential_bot, analytics_flags.potentialInfluencer AS potential_influencer,
           friends_count, favourites_count, network_features.influenceIndicators.influenceScore AS influence_score,
           listed_count, location, raw_description,
           profile_analysis.profileCompletenessScore AS profile_completeness_score,
           replace(network_features.networkType, '_', ' ') AS network_type, ingest_time
    FROM {NESTED_PROFILES}
)"""

STREAMING_PROFILES = f"(SELECT * EXCLUDE (created_year, favourites_count, influence_score) FROM {_UNNESTED_PROFILES})"

FLAT_PROFILES = f"""(
    SELECT * REPLACE (
        CASE WHEN created_year BETWEEN 2025 AND 2026 THEN 'Recent'
             WHEN created_year BETWEEN 2023 AND 2024 THEN 'Short-term'
             WHEN created_year BETWEEN 2020 AND 2022 THEN 'Mid-term'
             WHEN created_year BETWEEN 2016 AND 2019 THEN 'Long-term'
             ELSE 'Unknown' END AS account_age_category,
        is_verified::INT AS is_verified, potential_bot::INT AS potential_bot,
        potential_influencer::INT AS potential_influencer, nullif(location, '') AS location)
    FROM {_UNNESTED_PROFILES}
)"""
