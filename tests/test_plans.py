"""Tests for the physical plan properties that the jobs rely on at scale."""

import pytest
from pyspark.sql import functions as F

from tests.support import executed_plan, settings
from varve.domain.entities import REACTIONS
from varve.operators.joins import lookup_join
from varve.plans import audits, notifications, reports
from varve.plans.silver import build_history_view
from varve.sources.lake import Lake

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(autouse=True)
def whole_scan_descriptions(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


def find_file_scans(plan, table_name):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table_name}.parquet" in line
    ]


def test_history_is_deduplicated_before_shuffle(spark, awkward_dir):
    plan = executed_plan(
        build_history_view(Lake(spark, awkward_dir), REACTIONS).select(
            "reaction_id", "is_current"
        )
    )
    _, _, pre_shuffle_plan = plan.split("Exchange hashpartitioning")
    assert "partial_max" in pre_shuffle_plan


def test_lookup_filter_is_pushed_down_to_scan(spark, awkward_dir):
    lookup_df = audits.history_account_lookup(spark, awkward_dir, account_id=77).select(
        "account_name"
    )
    [scan] = find_file_scans(executed_plan(lookup_df), "account_user")
    assert "EqualTo(account_id,77)" in scan


def test_mart_prunes_old_loads_and_unused_columns(spark, awkward_dir):
    account_scans = find_file_scans(
        executed_plan(reports.report_category_distribution(spark, awkward_dir)),
        "account_user",
    )
    assert any("EqualTo(ingest_time" in scan for scan in account_scans)
    assert not any("password" in scan for scan in account_scans)


def test_json_is_parsed_once_without_python_udfs(spark, awkward_dir):
    plan = executed_plan(reports.report_category_distribution(spark, awkward_dir))
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


def test_lookup_join_splits_skewed_partitions(spark):
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "32",
    }
    child_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 7, id % 500) AS parent", "hash(id) AS x"
    )
    parent_df = spark.range(1000).groupBy((F.col("id") % 500).alias("key")).count()
    with settings(spark, NO_BROADCAST_CONF | skew_conf):
        assert "skew=true" in executed_plan(
            lookup_join(child_df, "parent", parent_df, "key")
        )


@pytest.mark.parametrize(
    "job",
    [
        reports.advertiser_bot_exposure,
        reports.hashtag_audiences,
        notifications.hashtag_post_notifications,
    ],
)
def test_jobs_do_not_force_broadcast_or_cartesian_joins(spark, awkward_dir, job):
    with settings(spark, NO_BROADCAST_CONF):
        plan = executed_plan(job(spark, awkward_dir))
    assert "Broadcast" not in plan and "Cartesian" not in plan
