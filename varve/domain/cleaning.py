"""Per-table cleaning transformations. All functions support both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.domain.entities import ACCOUNTS
from varve.functions.text import (
    blank_non_digits,
    fold_accents,
    null_if,
    underscores_to_spaces,
)

EUROS_PER_DOLLAR = 0.9


def usd_to_eur(amount_usd: Column) -> Column:
    return amount_usd.cast("double") * EUROS_PER_DOLLAR


def unchanged(rows: DataFrame) -> DataFrame:
    return rows


def clean_accounts(rows: DataFrame) -> DataFrame:
    trim_columns = (
        "account_name",
        "profile_url",
        "profile_image_storage",
        "profile_baner_storage",
    )
    optional_name_columns = ("first_name", "last_name", "display_name")
    return rows.drop(*ACCOUNTS.secrets).withColumns(
        {"is_group": F.col("is_group").cast("int")}
        | {name: F.trim(name) for name in trim_columns}
        | {name: null_if(F.trim(name)) for name in optional_name_columns}
    )


def clean_advertisers(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            "destination_group": underscores_to_spaces("destination_group"),
            "billing_account_code": blank_non_digits("billing_account_code"),
        }
    )


def clean_advertisements(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            "ad_name": fold_accents(underscores_to_spaces("ad_name")),
            "ad_title": fold_accents("ad_title"),
            "pricing_model": null_if("pricing_model"),
            "ad_text": fold_accents("ad_text"),
            "euro_price": usd_to_eur(F.col("price_usd")),
        }
    )


def clean_posts(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {"post_text": F.trim("post_text"), "visibility": null_if("visibility")}
    )


def clean_hashtags(rows: DataFrame) -> DataFrame:
    return rows.withColumn("tag_text", F.trim("tag_text"))


def clean_comments(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            "comment_text": F.trim("comment_text"),
            "status": null_if("status"),
            "is_image": F.col("is_image").cast("int"),
        }
    )


def clean_reactions(rows: DataFrame) -> DataFrame:
    return rows.withColumn("reaction_type", null_if("reaction_type"))
