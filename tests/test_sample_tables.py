"""Tests for marts and other jobs on the sample tables, which have realistic group sizes."""

import pytest

from tests.support import assert_rows_equal, run_sql
from varve.plans import (
    gold,
    inherited,
    inherited_sql,
    marts_sql,
    notifications,
    notifications_sql,
)
from varve.streaming import capture, capture_sql


@pytest.fixture
def sample_dir(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (gold.mart_top_account_growth, marts_sql.TOP_ACCOUNT_GROWTH),
        (gold.mart_advertiser_quarterly_spend, marts_sql.ADVERTISER_SPEND),
        (gold.mart_post_popularity, marts_sql.POST_POPULARITY),
        (gold.mart_post_popularity_product, marts_sql.POST_POPULARITY_OVER_JOINED_ROWS),
        (gold.mart_user_top_hashtags, marts_sql.USER_TOP_HASHTAGS),
        (gold.mart_account_master, marts_sql.ACCOUNT_MASTER),
        (
            notifications.hashtag_post_notifications,
            notifications_sql.LATEST_TOP_HASHTAG_POSTS,
        ),
        (inherited.history_repair, inherited_sql.CLASSIFIED_VERSIONS),
        (capture.capture_extract_reconcile, capture_sql.LOST_CHANGES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    assert_rows_equal(job(spark, sample_dir), run_sql(statement, sample_dir))


def test_follow_edges_are_sorted(spark, sample_dir):
    edges = [
        (row.year or 0, row.followed_account_id)
        for row in gold.mart_follow_edges(spark, sample_dir).collect()
    ]
    assert edges == sorted(edges)
