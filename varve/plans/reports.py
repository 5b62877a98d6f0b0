"""Analyst reports built on the marts and the profile feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varve.domain.current import make_snapshot_reader
from varve.domain.entities import (
    ADVERTISEMENTS,
    ADVERTISERS,
    COMMENTS,
    PROFILES,
    REACTIONS,
)
from varve.domain.staging import flatten_source
from varve.functions.dates import age_category
from varve.operators.joins import lookup_join
from varve.operators.ranking import with_dense_rank
from varve.plans import marts
from varve.plans.audits import DEFAULT_AS_OF_TIME
from varve.sources.lake import Lake

DIMENSIONS = (
    "verification_confidence",
    "is_group",
    "account_age_category",
    "potential_bot",
)


def report_category_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count account master rows by each of four categorical dimensions, as a sanity check before training."""
    master_df = marts.account_master(
        make_snapshot_reader(Lake(spark, source_dir).source)
    )
    dimensions_df = master_df.select(
        *(F.col(name).cast("string") for name in DIMENSIONS)
    )
    return (
        dimensions_df.unpivot([], list(DIMENSIONS), "dimension", "value")
        .groupBy("dimension", "value")
        .agg(F.count("*").alias("accounts"))
    )


def report_top_friends(
    spark: SparkSession, source_dir: str, accounts: int = 10
) -> DataFrame:
    """Return the top accounts by friend count, summed across all their parseable profile documents."""
    profiles = flatten_source(
        PROFILES, Lake(spark, source_dir).source(PROFILES)
    ).filter(F.col("user_id").isNotNull())
    sort_cols = (F.desc_nulls_last("total_friends"), F.col("user_id"))
    totals_df = profiles.groupBy("user_id").agg(
        F.sum("friends_count").alias("total_friends")
    )
    position = F.row_number().over(Window.orderBy(*sort_cols))
    return (
        totals_df.orderBy(*sort_cols)
        .limit(accounts)
        .select(position.alias("position"), "*")
    )


def report_creation_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct account creation years in the feed, newest first, with long-term years labelled."""
    profiles = flatten_source(PROFILES, Lake(spark, source_dir).source(PROFILES))
    years = profiles.select(
        F.left("account_creation_year_month", F.lit(4)).alias("creation_year")
    ).distinct()
    category = age_category(F.col("creation_year").cast("int"))
    return years.withColumn("label", F.when(category == "Long-term", category)).orderBy(
        F.desc("creation_year")
    )


def advertiser_spend_restatement(
    spark: SparkSession, source_dir: str, moment: datetime = DEFAULT_AS_OF_TIME
) -> DataFrame:
    """Compare quarterly spend as of `moment` with current values, to show restatements from later loads."""
    read_source = Lake(spark, source_dir).source
    as_of_spend = marts.advertiser_quarterly_spend(
        make_snapshot_reader(read_source, at=moment)
    ).withColumnRenamed("usd_price", "usd_then")
    current_spend = marts.advertiser_quarterly_spend(
        make_snapshot_reader(read_source)
    ).withColumnRenamed("usd_price", "usd_now")
    return (
        as_of_spend.unionByName(current_spend, allowMissingColumns=True)
        .groupBy("year_quart", "advertiser_name")
        .agg(F.max("usd_then").alias("usd_then"), F.max("usd_now").alias("usd_now"))
    )


def post_first_day_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank active posts within each creation day by the reactions and comments they received that day."""
    current = make_snapshot_reader(Lake(spark, source_dir).source)
    metric_sources = {
        "first_day_reactions": current(REACTIONS, "post_id", "reacted_at_time"),
        "first_day_comments": current(COMMENTS, "post_id", "created_at_time"),
    }
    join_keys = ["post_id", "created_at_time"]
    posts = marts.get_active_posts(current, "created_at_time").dropna()
    for name, df in metric_sources.items():
        daily_counts = (
            df.toDF(*join_keys).groupBy(join_keys).agg(F.count("*").alias(name))
        )
        posts = posts.join(daily_counts, join_keys, "left")
    engagement = F.col("first_day_reactions") + F.col("first_day_comments")
    return with_dense_rank(
        posts.fillna(0, list(metric_sources)),
        ["created_at_time"],
        engagement,
        "day_rank",
    )


def hashtag_audiences(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each hashtag, count the accounts that have it among their top hashtags and sum their uses of it."""
    top_hashtags = marts.get_top_hashtags(
        make_snapshot_reader(Lake(spark, source_dir).source)
    )
    return (
        top_hashtags.filter(F.col("tag_text").isNotNull())
        .groupBy("tag_text")
        .agg(F.count("*").alias("accounts"), F.sum("uses").alias("uses"))
    )


def advertiser_bot_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the count and share of reactions to each advertiser's promoted posts that come from flagged bots."""
    current = make_snapshot_reader(Lake(spark, source_dir).source)
    bot_flags = marts.account_master(current, details=["potential_bot"]).select(
        "account_id", "potential_bot"
    )
    agg_exprs = {
        "reactions": F.count("*"),
        "bot_reactions": F.count_if(F.col("potential_bot") == 1),
        "unknown_reactions": F.count_if(F.col("potential_bot").isNull()),
    }

    def sum_counts_by(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(*(F.sum(name).alias(name) for name in agg_exprs))

    flagged_df = lookup_join(
        current(REACTIONS, "account_id", "post_id"),
        "account_id",
        bot_flags,
        "account_id",
        "left",
    )
    counts_by_post = flagged_df.groupBy("post_id").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    counts_by_ad = sum_counts_by(
        counts_by_post.join(
            marts.get_active_posts(current, "advertisement_id"), "post_id"
        ),
        "advertisement_id",
    )
    ads = current(ADVERTISEMENTS, "advertisement_id", "advertiser_id")
    return (
        current(ADVERTISERS, "advertiser_id")
        .join(
            sum_counts_by(counts_by_ad.join(ads, "advertisement_id"), "advertiser_id"),
            "advertiser_id",
            "left",
        )
        .fillna(0, list(agg_exprs))
        .withColumn("bot_share", F.try_divide("bot_reactions", "reactions"))
    )
