"""Gold layer: typed mart tables, clustered by their filter columns and fully overwritten on refresh."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.domain.current import SnapshotReader, make_snapshot_reader
from varve.domain.entities import ACCOUNTS, CALENDAR, POST_HASHTAGS, POSTS, Entity
from varve.operators.joins import union_all
from varve.operators.layout import cluster_by
from varve.plans import marts
from varve.session import materialize, run_concurrently
from varve.sources.lake import Lake


@dataclass(frozen=True)
class Mart:
    """A gold table definition. `layout` ends with a high-cardinality column so a large month can span files."""

    name: str
    build: Callable[[SnapshotReader], DataFrame]
    schema: str
    layout: tuple[str, ...]

    def refresh(
        self, lake: Lake, current: SnapshotReader, layer: str = "gold"
    ) -> DataFrame:
        """Rebuild the table and return its rows. On failure, the previous version remains readable."""
        return lake.table(layer, self.name, self.schema).replace(
            cluster_by(self.build(current), self.layout)
        )


TOP_ACCOUNT_GROWTH = Mart(
    "top_account_growth_per_year",
    marts.top_account_growth,
    "year int, user bigint, number_of_followers bigint",
    layout=("year",),
)
ADVERTISER_SPEND = Mart(
    "advertiser_quarterly_spend",
    marts.advertiser_quarterly_spend,
    "year_quart string, advertiser_name string, usd_price double, eur_price double",
    layout=("year_quart", "advertiser_name"),
)
POST_POPULARITY = Mart(
    "post_popularity_score",
    marts.post_popularity,
    "year int, month int, post_id bigint, author_id bigint, visibility string, language_code string, "
    "reaction_type string, num_reacts bigint, num_comments bigint, num_hashtags bigint",
    layout=("year", "month", "post_id"),
)
POST_POPULARITY_PRODUCT = replace(
    POST_POPULARITY, name="post_popularity_product", build=marts.post_popularity_product
)
USER_TOP_HASHTAGS = Mart(
    "user_top_hashtags",
    marts.user_top_hashtags,
    "account_id bigint, hashtags string",
    layout=("account_id",),
)
ACCOUNT_MASTER = Mart(
    "account_master_view",
    marts.account_master,
    "account_id bigint, account_name string, is_group boolean, account_age_category string, "
    "profile_completeness_score double, friends_count int, favourites_count int, influence_score double, "
    "account_creation_year_month string, created_year int, is_verified int, listed_count int, "
    "verification_confidence string, potential_influencer int, potential_bot int",
    layout=("account_id",),
)
ACCOUNT_MASTER_ALL = Mart(
    "account_master_view",
    marts.account_master_all,
    "account_id bigint, account_name string, is_group int, account_age_category string, "
    "profile_completeness_score double, friends_count int, is_verified boolean, "
    "verification_confidence string, potential_influencer boolean, potential_bot boolean",
    layout=("account_id",),
)

SHARED_MARTS = (
    TOP_ACCOUNT_GROWTH,
    ADVERTISER_SPEND,
    POST_POPULARITY,
    USER_TOP_HASHTAGS,
)
BATCH_MARTS = (*SHARED_MARTS, ACCOUNT_MASTER)
STREAMED_MARTS = (*SHARED_MARTS, ACCOUNT_MASTER_ALL)

# Tables read by multiple marts, mapped to the required columns. Each is deduplicated once per refresh.
SHARED_INPUTS = {
    ACCOUNTS: ("account_id", "account_name", "is_group"),
    CALENDAR: ("time_id", "year", "month", "quarter"),
    POSTS: (
        "post_id",
        "author_id",
        "visibility",
        "created_at_time",
        "language_code",
        "is_deleted",
    ),
    POST_HASHTAGS: POST_HASHTAGS.keys,
}


def refresh_marts(
    lake: Lake,
    current: SnapshotReader,
    target_marts: Sequence[Mart] = BATCH_MARTS,
    layer: str = "gold",
) -> dict[str, DataFrame]:
    """Refresh the given marts concurrently and return the written tables keyed by mart name."""
    return dict(
        run_concurrently(
            lake.spark,
            lambda mart: (mart.name, mart.refresh(lake, current, layer)),
            target_marts,
        )
    )


def gold_marts_refresh(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Rebuild the five marts from the current source snapshots and return each mart's row count."""
    lake = Lake(spark, source_dir, lake_dir)
    read_latest = make_snapshot_reader(lake.source)
    materialized_dfs = run_concurrently(
        spark,
        lambda entity: materialize(read_latest(entity, *SHARED_INPUTS[entity])),
        SHARED_INPUTS,
    )
    shared_dfs = dict(zip(SHARED_INPUTS, materialized_dfs))

    def read_snapshot(entity: Entity, *columns: str) -> DataFrame:
        return (
            shared_dfs[entity].select(*columns)
            if entity in shared_dfs
            else read_latest(entity, *columns)
        )

    return union_all(
        df.select(F.lit(name).alias("mart"), F.count("*").alias("row_count"))
        for name, df in refresh_marts(lake, read_snapshot).items()
    )


def _refresh_mart(
    spark: SparkSession, source_dir: str, lake_dir: str | None, mart: Mart
) -> DataFrame:
    lake = Lake(spark, source_dir, lake_dir)
    return mart.refresh(lake, make_snapshot_reader(lake.source))


def mart_top_account_growth(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh the mart of each year's top account by active followers gained."""
    return _refresh_mart(spark, source_dir, lake_dir, TOP_ACCOUNT_GROWTH)


def mart_advertiser_quarterly_spend(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh the mart of ad spend per advertiser and quarter, in USD and EUR."""
    return _refresh_mart(spark, source_dir, lake_dir, ADVERTISER_SPEND)


def mart_post_popularity(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh the mart of reaction counts per active post and type, with actual comment and hashtag counts."""
    return _refresh_mart(spark, source_dir, lake_dir, POST_POPULARITY)


def mart_post_popularity_product(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh the mart that scores each post over the Cartesian product of its reactions, comments and hashtags."""
    return _refresh_mart(spark, source_dir, lake_dir, POST_POPULARITY_PRODUCT)


def mart_user_top_hashtags(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh the ad targeting mart that lists each account's top hashtags as a comma-separated string."""
    return _refresh_mart(spark, source_dir, lake_dir, USER_TOP_HASHTAGS)


def mart_account_master(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Refresh the mart of current accounts and their profile details, used as training data for bot detection."""
    return _refresh_mart(spark, source_dir, lake_dir, ACCOUNT_MASTER)


def mart_follow_edges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return active follow edges with their start year, sorted by year and followed account."""
    edges = marts.build_follow_edges(
        make_snapshot_reader(Lake(spark, source_dir).source)
    )
    # Including the follower in the sort key spreads a heavily followed account's edges across tasks.
    return edges.orderBy("year", "followed_account_id", "follower_account_id")


def mart_running_followers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each account's cumulative active follower count by year."""
    return marts.compute_cumulative_followers(
        make_snapshot_reader(Lake(spark, source_dir).source)
    )
