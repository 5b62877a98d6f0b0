"""Post selection for account notifications."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varve.domain.current import SnapshotReader, make_snapshot_reader
from varve.domain.entities import CALENDAR, HASHTAGS, POST_HASHTAGS, POSTS
from varve.operators.joins import lookup_join
from varve.plans.marts import get_top_hashtags
from varve.sources.lake import Lake

POSTS_PER_ACCOUNT = 10


def _get_latest_posts(posts: DataFrame, group: Sequence[str], count: int) -> DataFrame:
    # Spark also applies the row_number limit before the shuffle, so no task receives all rows of a hot key.
    position = F.row_number().over(
        Window.partitionBy(*group).orderBy(F.desc("post_date"), F.desc("post_id"))
    )
    return posts.withColumn("position", position).filter(F.col("position") <= count)


def _get_candidate_posts(current: SnapshotReader, k: int) -> DataFrame:
    """Return up to 2k public posts per hashtag, enough to contain the latest k after excluding any one author."""
    posts = current(
        POSTS, "post_id", "author_id", "visibility", "created_at_time", "is_deleted"
    )
    public_posts = posts.filter(
        ~F.col("is_deleted") & (F.col("visibility") == "public")
    )
    dates = (
        current(CALENDAR, "time_id", "date")
        .dropna()
        .withColumnRenamed("date", "post_date")
    )
    posts_with_date = lookup_join(public_posts, "created_at_time", dates, "time_id")
    post_hashtags = lookup_join(
        current(POST_HASHTAGS, "post_id", "hashtag_id"),
        "post_id",
        posts_with_date,
        "post_id",
    )
    with_tag_df = lookup_join(
        post_hashtags,
        "hashtag_id",
        current(HASHTAGS, "hashtag_id", "tag_text").dropna(),
        "hashtag_id",
    )
    candidates = with_tag_df.select(
        "tag_text", "post_id", "author_id", "post_date"
    ).distinct()
    return _get_latest_posts(
        _get_latest_posts(candidates, ["tag_text", "author_id"], k), ["tag_text"], 2 * k
    ).drop("position")


def hashtag_post_notifications(
    spark: SparkSession, source_dir: str, k: int = POSTS_PER_ACCOUNT
) -> DataFrame:
    """For each account, return the `k` latest public posts by other authors that use one of its top hashtags.

    Accounts are joined only to each hashtag's candidate posts, which bounds the fan-out. A post matching several
    of an account's top hashtags is deduplicated, keeping the minimum `tag_text`.
    """
    current = make_snapshot_reader(Lake(spark, source_dir).source)
    # Cast the join key to binary so it differs from the candidates' partitioning and Spark can split a skewed tag.
    join_key = F.col("tag_text").cast("binary").alias("tag")
    matched_df = (
        get_top_hashtags(current)
        .select("account_id", join_key)
        .join(_get_candidate_posts(current, k).select("*", join_key), "tag")
    )
    deduplicated_df = (
        matched_df.filter(~F.col("author_id").eqNullSafe(F.col("account_id")))
        .groupBy("account_id", "post_id", "post_date")
        .agg(F.min("tag_text").alias("tag_text"))
    )
    return _get_latest_posts(deduplicated_df, ["account_id"], k).select(
        "account_id", "position", "post_id", "post_date", "tag_text"
    )
