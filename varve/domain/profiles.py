"""Schema, parsing and flattening for the JSON profile documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.columns import INGEST_TIME
from varve.domain.entities import PROFILES
from varve.functions.dates import AGE_BASE_YEAR, age_category, year_month
from varve.functions.json_values import (
    Declared,
    flag,
    integer,
    integer_or_digits,
    number,
    text,
    text_or_integer,
    cast_to_declared_types,
)
from varve.functions.text import parse_integer, null_if, underscores_to_spaces
from varve.operators.documents import parse_json_objects

PROFILE_FIELD_TYPES: Declared = {
    "userId": integer_or_digits,
    "friendsCount": integer,
    "favouritesCount": integer,
    "listedCount": integer,
    "location": text,
    "rawDescription": text,
    "accountMetadata": {
        "accountAge": {
            "createdYear": text_or_integer,
            "createdMonth": text_or_integer,
            "accountAgeCategory": text,
        },
        "verificationStatus": {"isVerified": flag, "verificationConfidence": text},
    },
    "analyticsFlags": {"potentialBot": flag, "potentialInfluencer": flag},
    "profileAnalysis": {"profileCompletenessScore": number},
    "networkFeatures": {
        "networkType": text,
        "influenceIndicators": {"influenceScore": number},
    },
}

# Output column for each top-level JSON field. The feed's user_id column is used instead of userId.
FIELD_TO_COLUMN = {
    "friendsCount": "friends_count",
    "favouritesCount": "favourites_count",
    "listedCount": "listed_count",
    "location": "location",
    "rawDescription": "raw_description",
    "accountMetadata": "account_metadata",
    "analyticsFlags": "analytics_flags",
    "profileAnalysis": "profile_analysis",
    "networkFeatures": "network_features",
}

NESTED_COLUMNS = ("user_id", *PROFILES.position, *FIELD_TO_COLUMN.values(), INGEST_TIME)
UNREADABLE_DOC = "unreadable_doc"


def parse_feed(feed_df: DataFrame) -> DataFrame:
    """Parse each feed row into the declared field types, without flattening or cleaning.

    If `doc` is not a valid JSON object, the fields are null and `unreadable_doc` holds the raw text.
    `created_year` is parsed here, while its original JSON type is still available.
    """
    document = F.col("_document")
    created_year = integer_or_digits(
        F.col("_document.accountMetadata.accountAge.createdYear")
    )
    return parse_json_objects(feed_df, "doc", PROFILE_FIELD_TYPES, "_document").select(
        "user_id",
        *PROFILES.position,
        *(
            cast_to_declared_types(document[field], PROFILE_FIELD_TYPES[field]).alias(
                column
            )
            for field, column in FIELD_TO_COLUMN.items()
        ),
        INGEST_TIME,
        created_year.try_cast("int").alias("created_year"),
        F.when(document.isNull(), F.col("doc")).alias(UNREADABLE_DOC),
    )


def parse_valid_profiles(feed_df: DataFrame) -> DataFrame:
    """Parse the feed with `parse_feed` and drop rows with malformed documents."""
    return parse_feed(feed_df).filter(F.col(UNREADABLE_DOC).isNull())


def flatten_profiles(
    profiles_df: DataFrame, base_year: int = AGE_BASE_YEAR
) -> DataFrame:
    """Flatten and clean profiles, casting flags to 0/1 and deriving the age category from the creation year."""
    flags = {
        name: F.col(name).cast("int")
        for name in ("is_verified", "potential_bot", "potential_influencer")
    }
    flat_df = _flatten(profiles_df, age_category(F.col("created_year"), base_year))
    return flat_df.withColumns(flags | {"location": null_if("location", "")})


def flatten_streaming_profiles(profiles_df: DataFrame) -> DataFrame:
    """Flatten profiles for the streaming pipeline, keeping boolean flags and the document's age category."""
    flat_df = _flatten(
        profiles_df,
        underscores_to_spaces("account_metadata.accountAge.accountAgeCategory"),
    )
    return flat_df.drop("created_year", "favourites_count", "influence_score")


def _flatten(profiles_df: DataFrame, age_category_col: Column) -> DataFrame:
    month = parse_integer(F.col("account_metadata.accountAge.createdMonth"), "int")
    verification = F.col("account_metadata.verificationStatus")
    return profiles_df.select(
        "user_id",
        *PROFILES.position,
        year_month(F.col("created_year"), month).alias("account_creation_year_month"),
        "created_year",
        age_category_col.alias("account_age_category"),
        verification["isVerified"].alias("is_verified"),
        verification["verificationConfidence"].alias("verification_confidence"),
        F.col("analytics_flags.potentialBot").alias("potential_bot"),
        F.col("analytics_flags.potentialInfluencer").alias("potential_influencer"),
        "friends_count",
        "favourites_count",
        F.col("network_features.influenceIndicators.influenceScore").alias(
            "influence_score"
        ),
        "listed_count",
        "location",
        "raw_description",
        F.col("profile_analysis.profileCompletenessScore").alias(
            "profile_completeness_score"
        ),
        underscores_to_spaces("network_features.networkType").alias("network_type"),
        INGEST_TIME,
    )
