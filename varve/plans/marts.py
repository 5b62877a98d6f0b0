"""Transformations that build the marts from current table snapshots.

Where possible, facts are pre-aggregated by key before joining to their parent table. This limits skew:
a post with a third of all reactions contributes only a few rows to the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varve.domain.cleaning import usd_to_eur
from varve.domain.current import SnapshotReader
from varve.domain.entities import (
    ACCOUNTS,
    ADVERTISEMENTS,
    ADVERTISERS,
    CALENDAR,
    COMMENTS,
    FOLLOWS,
    HASHTAGS,
    POST_HASHTAGS,
    POSTS,
    PROFILES,
    REACTIONS,
)
from varve.functions.dates import year_quarter
from varve.operators.joins import lookup_join

TOP_HASHTAG_RANKS = 3

# Profile columns included in each variant of the account master.
MASTER_DETAILS = (
    "account_age_category",
    "profile_completeness_score",
    "friends_count",
    "favourites_count",
    "influence_score",
    "account_creation_year_month",
    "created_year",
    "is_verified",
    "listed_count",
    "verification_confidence",
    "potential_influencer",
    "potential_bot",
)
STREAMED_MASTER_DETAILS = (
    "account_age_category",
    "profile_completeness_score",
    "friends_count",
    "is_verified",
    "verification_confidence",
    "potential_influencer",
    "potential_bot",
)


def build_follow_edges(current: SnapshotReader) -> DataFrame:
    """Return active follows with their start year, dropping those with no match in the calendar dimension."""
    follows = current(FOLLOWS, *FOLLOWS.keys, "followed_at_time_id", "status").filter(
        F.col("status") == "active"
    )
    follows_with_year = lookup_join(
        follows, "followed_at_time_id", current(CALENDAR, "time_id", "year"), "time_id"
    )
    return follows_with_year.select(
        "year", "followed_account_id", "follower_account_id"
    )


def top_account_growth(current: SnapshotReader) -> DataFrame:
    """Return the account that gained the most active followers in each year, breaking ties by lowest id."""
    new_followers = (
        build_follow_edges(current).groupBy("year", "followed_account_id").count()
    )
    top_account = F.min_by(
        "followed_account_id", F.struct(-F.col("count"), "followed_account_id")
    )
    return new_followers.groupBy("year").agg(
        top_account.alias("user"), F.max("count").alias("number_of_followers")
    )


def compute_cumulative_followers(current: SnapshotReader) -> DataFrame:
    """Return each account's running total of active followers for every year in which it gained any."""
    new_followers = (
        build_follow_edges(current).groupBy("year", "followed_account_id").count()
    )
    running_total = F.sum("count").over(
        Window.partitionBy("followed_account_id").orderBy("year")
    )
    return new_followers.select(
        "year", "followed_account_id", running_total.alias("running_followers")
    )


def advertiser_quarterly_spend(current: SnapshotReader) -> DataFrame:
    """Sum spend by advertiser name and ad creation quarter. Advertisers without ads get 0 and a null quarter."""
    quarters = current(CALENDAR, "time_id", "year", "quarter").select(
        "time_id", year_quarter(F.col("year"), F.col("quarter")).alias("year_quart")
    )
    ads = current(ADVERTISEMENTS, "advertiser_id", "price_usd", "created_at_time")
    spend = (
        lookup_join(ads, "created_at_time", quarters, "time_id", "left")
        .groupBy("advertiser_id", "year_quart")
        .agg(F.sum("price_usd").alias("dollars"))
    )
    total_usd = F.coalesce(F.sum("dollars"), F.lit(0.0))
    return (
        current(ADVERTISERS, "advertiser_id", "advertiser_name")
        .join(spend, "advertiser_id", "left")
        .groupBy("year_quart", "advertiser_name")
        .agg(total_usd.alias("usd_price"), usd_to_eur(total_usd).alias("eur_price"))
    )


def get_active_posts(current: SnapshotReader, *columns: str) -> DataFrame:
    """Return `post_id` and the given columns, excluding posts where `is_deleted` is true or null."""
    return (
        current(POSTS, "post_id", *columns, "is_deleted")
        .filter(~F.col("is_deleted"))
        .drop("is_deleted")
    )


def post_popularity(current: SnapshotReader) -> DataFrame:
    """Return each active post's reaction counts by type, along with its comment and hashtag counts."""
    metric_sources = {
        "num_reacts": current(REACTIONS, "post_id", "reaction_type"),
        "num_comments": current(COMMENTS, "post_id"),
        "num_hashtags": current(POST_HASHTAGS, "post_id"),
    }
    attribute_cols = ("author_id", "visibility", "language_code")
    posts = get_active_posts(current, *attribute_cols, "created_at_time")
    for name, df in metric_sources.items():
        posts = posts.join(
            df.groupBy(df.columns).agg(F.count("*").alias(name)), "post_id", "left"
        )
    posts_with_month = lookup_join(
        posts,
        "created_at_time",
        current(CALENDAR, "time_id", "year", "month"),
        "time_id",
        "left",
    )
    return posts_with_month.select(
        "year", "month", "post_id", *attribute_cols, "reaction_type", *metric_sources
    ).fillna(0, list(metric_sources))


def post_popularity_product(current: SnapshotReader) -> DataFrame:
    """Compute popularity over the Cartesian product of each post's reactions, comments and hashtags.

    The three counts are multiplied, so the Cartesian product is never materialized.
    """
    count_cols = ("num_reacts", "num_comments", "num_hashtags")
    reactions, comments, hashtags = (F.greatest(name, F.lit(1)) for name in count_cols)
    combination_count = reactions * comments * hashtags
    scores = {
        name: F.when(F.col(name) > 0, combination_count).otherwise(0)
        for name in count_cols
    }
    return post_popularity(current).withColumns(scores)


def get_top_hashtags(current: SnapshotReader) -> DataFrame:
    """Return each account's hashtags in the top three dense ranks by `uses`, including ties."""
    post_hashtags = current(POST_HASHTAGS, "post_id", "hashtag_id")
    with_author_df = lookup_join(
        post_hashtags, "post_id", current(POSTS, "post_id", "author_id"), "post_id"
    )
    with_tag_df = lookup_join(
        with_author_df,
        "hashtag_id",
        current(HASHTAGS, "hashtag_id", "tag_text"),
        "hashtag_id",
    )
    tag_counts = with_tag_df.groupBy(
        F.col("author_id").alias("account_id"), "tag_text"
    ).agg(F.count("*").alias("uses"))
    # Spark also applies the rank limit before the shuffle, so only each partition's top rows per account are shuffled.
    rank = F.dense_rank().over(Window.partitionBy("account_id").orderBy(F.desc("uses")))
    top_hashtags = tag_counts.withColumn("rank", rank).filter(
        F.col("rank") <= TOP_HASHTAG_RANKS
    )
    return top_hashtags.join(current(ACCOUNTS, "account_id"), "account_id")


def user_top_hashtags(current: SnapshotReader) -> DataFrame:
    """Return each account's top hashtags as a comma-separated string, most used first."""
    hashtag_list = F.expr(
        "listagg(tag_text, ', ') WITHIN GROUP (ORDER BY rank, tag_text)"
    )
    return (
        get_top_hashtags(current)
        .groupBy("account_id")
        .agg(hashtag_list.alias("hashtags"))
    )


def account_master(
    current: SnapshotReader, details: Sequence[str] = MASTER_DETAILS, how: str = "inner"
) -> DataFrame:
    """Join accounts to their profile details. By default, accounts without a profile are dropped."""
    profiles = current(PROFILES, "user_id", *details).withColumnRenamed(
        "user_id", "account_id"
    )
    return current(ACCOUNTS, "account_id", "account_name", "is_group").join(
        profiles, "account_id", how
    )


def account_master_all(current: SnapshotReader) -> DataFrame:
    """Return all accounts, left-joined to their profile details."""
    return account_master(current, STREAMED_MASTER_DETAILS, "left")
