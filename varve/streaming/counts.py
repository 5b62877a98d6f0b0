"""Persisted counts that are updated incrementally by each micro-batch instead of being fully recomputed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.columns import CHANGE_TYPE, INGEST_TIME, STANDS
from varve.domain.current import make_snapshot_reader
from varve.domain.entities import CALENDAR, FOLLOWS, REACTIONS
from varve.domain.expectations import RULES
from varve.operators.changes import INSERT, POSTIMAGE
from varve.operators.joins import lookup_join
from varve.operators.keys import get_latest_per_key
from varve.operators.layout import cluster_by, pruned_semi_join
from varve.operators.rules import rule_counts, qualified_rule_name
from varve.sources.lake import Lake
from varve.sources.tables import ROWS
from varve.streaming.change_feed import refresh_change_feed
from varve.streaming.runner import run_until_complete
from varve.streaming.totals import upsert_counts

LAYER = "streaming/counts"


def count_rule_outcomes(lake: Lake) -> DataFrame:
    """Count passes and failures of the reaction rules per load. Late-arriving rows count towards their original load."""
    metrics_table = lake.table(
        LAYER,
        "reaction_rules",
        f"{INGEST_TIME} timestamp, rule string, passed bigint, failed bigint",
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = rule_counts(batch_df, RULES[REACTIONS], [INGEST_TIME])
        metrics_df = counts_df.select(
            INGEST_TIME, qualified_rule_name().alias("rule"), "passed", "failed"
        )
        upsert_counts(
            metrics_table, metrics_df, [INGEST_TIME, "rule"], batch_id=batch_id
        )

    rule_columns = dict.fromkeys(rule.column for rule in RULES[REACTIONS])
    run_until_complete(
        lake.source_stream(REACTIONS).select(INGEST_TIME, *rule_columns),
        metrics_table.checkpoint,
        upsert_batch,
    )
    return metrics_table.read()


def count_reactions(lake: Lake, changes_df: DataFrame) -> DataFrame:
    """Count reactions per post and type from a streaming change feed.

    Inserts and postimages add one; deletes and preimages subtract one. A retraction reverses the sign.
    """
    keys = ["post_id", "reaction_type"]
    counts_table = lake.table(
        LAYER,
        "post_reactions",
        "post_id bigint, reaction_type string, num_reacts bigint",
    )
    sign = F.when(
        F.col(CHANGE_TYPE).isin(INSERT, POSTIMAGE) == F.col(STANDS), 1
    ).otherwise(-1)
    deltas_df = changes_df.filter(F.col("post_id").isNotNull()).select(
        *keys, sign.alias("num_reacts")
    )
    run_until_complete(
        deltas_df,
        counts_table.checkpoint,
        lambda df, batch_id: upsert_counts(
            counts_table, df, keys, "post_id", batch_id=batch_id
        ),
    )
    return counts_table.read().filter(F.col("num_reacts") > 0)


def count_followers(lake: Lake) -> DataFrame:
    """Count active followers per account and year from a stream of follow upserts.

    The latest row for each follower/account pair is stored with the year it counts towards, so that a newer row
    can retract that contribution.
    """
    keys = ["year", "followed_account_id"]
    counts_table = lake.table(
        LAYER,
        "followers",
        "year int, followed_account_id bigint, number_of_followers bigint",
    )
    follows_table = lake.table(
        LAYER, "counted_follows", f"{FOLLOWS.schema}, year int, counted boolean"
    )
    calendar_df = make_snapshot_reader(lake.source)(
        CALENDAR, "time_id", "year"
    ).withColumn("dated", F.lit(True))

    def build_deltas(df: DataFrame, sign: int) -> DataFrame:
        return df.filter("counted").select(
            *keys, F.lit(sign).alias("number_of_followers")
        )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if follows_table.has_batch(batch_id):
            return
        previous_df, retained_paths = follows_table.split(
            ROWS, lambda df: pruned_semi_join(df, batch_df, FOLLOWS.keys)
        )
        latest_df = get_latest_per_key(
            batch_df.unionByName(previous_df.select(batch_df.columns)), FOLLOWS.keys
        )
        enriched_df = lookup_join(
            latest_df, "followed_at_time_id", calendar_df, "time_id", "left"
        )
        flagged_df = enriched_df.withColumn(
            "counted", F.col("dated") & (F.col("status") == "active")
        )
        new_folders = follows_table.write(cluster_by(flagged_df, FOLLOWS.keys))
        deltas_df = build_deltas(follows_table.read_folders(new_folders), 1).union(
            build_deltas(previous_df, -1)
        )
        # Commit the follows last, so that a restart before that point recomputes the deltas from the same state.
        upsert_counts(
            counts_table, deltas_df, keys, "followed_account_id", batch_id=batch_id
        )
        follows_table.add(
            {ROWS: new_folders}, {ROWS: retained_paths}, batch_id=batch_id
        )

    run_until_complete(
        lake.source_stream(FOLLOWS), follows_table.checkpoint, upsert_batch
    )
    return counts_table.read()


def stream_expectation_metrics(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Track data quality metrics per load for the reaction stream, counting each row exactly once across restarts."""
    return count_rule_outcomes(Lake(spark, source_dir, lake_dir))


def stream_post_reaction_counts(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Incrementally update each post's reaction counts from the reactions change feed."""
    lake = Lake(spark, source_dir, lake_dir)
    return count_reactions(lake, refresh_change_feed(lake, REACTIONS).stream())


def stream_follower_growth(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Maintain active follower counts per account and year, retracting follows that end or change date."""
    return count_followers(Lake(spark, source_dir, lake_dir))
