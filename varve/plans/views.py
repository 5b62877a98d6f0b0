"""Expose the lake's tables as named views for Spark SQL."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from varve.plans.runs import medallion_run
from varve.sources.lake import Lake
from varve.sources.tables import find_tables

LAYERS = ("bronze", "silver", "gold")

# Trace every account in the silver history across the three layers.
ACCOUNT_TRACE = """
WITH versions AS (SELECT account_id, count(*) AS versions FROM silver_account_user GROUP BY account_id),
snapshot AS (SELECT account_id, true AS in_bronze FROM bronze_account_user),
master AS (SELECT account_id, true AS in_master FROM gold_account_master_view),
documents AS (SELECT user_id AS account_id, count(*) AS documents FROM bronze_account_details GROUP BY user_id),
posts AS (
    SELECT author_id AS account_id, count(*) AS current_posts FROM silver_posts WHERE is_current GROUP BY author_id
),
reactions AS (
    SELECT author_id AS account_id, sum(num_reacts) AS num_reacts FROM gold_post_popularity_score GROUP BY author_id
)
SELECT account_id, versions, in_bronze IS TRUE AS in_bronze, in_master IS TRUE AS in_master,
       zeroifnull(documents) AS documents, zeroifnull(current_posts) AS current_posts,
       zeroifnull(num_reacts) AS num_reacts, hashtags
FROM versions
LEFT JOIN snapshot USING (account_id)
LEFT JOIN master USING (account_id)
LEFT JOIN documents USING (account_id)
LEFT JOIN posts USING (account_id)
LEFT JOIN reactions USING (account_id)
LEFT JOIN gold_user_top_hashtags USING (account_id)
"""


def register_tables(
    spark: SparkSession, lake_root: str, layers: Sequence[str] = LAYERS
) -> list[str]:
    """Register each table in `layers` as a temporary view, such as `silver_posts`, and return the view names.

    A view is a snapshot of its table at registration time. Register again to pick up later commits.
    """
    view_names = []
    for layer in layers:
        for table in find_tables(spark, f"{lake_root}/{layer}"):
            view_names.append(
                table.path.removeprefix(f"{lake_root}/").replace("/", "_")
            )
            table.read().createOrReplaceTempView(view_names[-1])
    return view_names


def query_lake(spark: SparkSession, lake_dir: str, statement: str) -> DataFrame:
    """Run a SQL statement against the bronze, silver and gold tables as currently stored."""
    register_tables(spark, lake_dir)
    return spark.sql(statement)


def lake_sql_views(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    statement: str | None = None,
) -> DataFrame:
    """Update the lake and run a SQL statement, which by default traces each account across the layers."""
    lake_root = Lake(spark, source_dir, lake_dir).root
    medallion_run(spark, source_dir, lake_root)
    return query_lake(spark, lake_root, statement or ACCOUNT_TRACE)
