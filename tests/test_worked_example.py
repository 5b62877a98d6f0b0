"""Test every mart and report against hand-computed results for a small, synthetic social network."""

import json
from datetime import date

import pytest

from tests.support import assert_rows_equal, day, append_source_rows
from varve.domain import entities
from varve.plans import gold, notifications, reports, runs

OLD, NEW = day(0), day(80)
MARCH = date(2024, 3, 1)
JULY = date(2024, 7, 1)
JANUARY = date(2025, 1, 1)

# The latest extract of each table, as (populated columns, rows).
LATEST_ROWS = {
    entities.ACCOUNTS: (
        "account_id account_name is_group login",
        [(1, "ann", False, "a"), (2, " bo ", True, "b"), (3, "cy", None, "c")],
    ),
    entities.CALENDAR: (
        "time_id date year month quarter",
        [(10, MARCH, 2024, 3, 1), (20, JULY, 2024, 7, 3), (30, JANUARY, 2025, 1, 1)],
    ),
    entities.FOLLOWS: (
        "follower_account_id followed_account_id followed_at_time_id status",
        [
            *[(2, 1, 10, "active"), (3, 1, 20, "active"), (1, 2, 20, "active")],
            *[
                (3, 2, 30, "active"),
                (1, 3, 30, "active"),
                (2, 3, 30, "ended"),
                (4, 3, 99, "active"),
            ],
        ],
    ),
    entities.ADVERTISERS: ("advertiser_id advertiser_name", [(1, "Acme"), (2, "Idle")]),
    entities.ADVERTISEMENTS: (
        "advertisement_id advertiser_id price_usd created_at_time",
        [(7, 1, 100.0, 10), (8, 1, 50.0, 10), (8, 1, 40.0, 10), (9, 1, 20.0, 30)],
    ),
    entities.POSTS: (
        "post_id author_id visibility created_at_time advertisement_id is_deleted",
        [
            *[(100, 1, "public", 10, 7, False), (101, 1, "private", 10, None, False)],
            *[(102, 2, "public", 30, None, False), (103, 2, "public", 30, 8, True)],
        ],
    ),
    entities.HASHTAGS: ("hashtag_id tag_text", [(1, "cats"), (2, "art")]),
    entities.POST_HASHTAGS: (
        "post_id hashtag_id",
        [(100, 1), (100, 2), (101, 1), (102, 1), (103, 2)],
    ),
    entities.COMMENTS: (
        "comment_id post_id created_at_time",
        [(1, 100, 10), (2, 100, 20), (3, 100, 20), (4, 101, 20)],
    ),
    entities.REACTIONS: (
        "reaction_id account_id post_id reacted_at_time reaction_type",
        [
            *[
                (1, 2, 100, 10, "like"),
                (1, 2, 100, 10, "like"),
                (2, 3, 100, 20, "like"),
            ],
            *[(3, 1, 100, 10, "wow"), (4, 2, 103, 30, "sad")],
        ],
    ),
}

# Rows from an earlier extract, superseded by the latest one.
OLDER_ROWS = {
    entities.ACCOUNTS: [(4, "gone", False, "d")],
    entities.CALENDAR: [(10, MARCH, 2024, 3, 1)],
    entities.ADVERTISERS: [(1, "Acme")],
    entities.ADVERTISEMENTS: [(7, 1, 70.0, 10)],
    entities.REACTIONS: [(9, 1, 101, 10, "like")],
}

POST_100 = (2024, 3, 100, 1, "public", None)
POST_101 = (2024, 3, 101, 1, "private", None)
POST_102 = (2025, 1, 102, 2, "public", None)

EXPECTED = {
    gold.mart_follow_edges: [
        (2024, 1, 2),
        (2024, 1, 3),
        (2024, 2, 1),
        (2025, 2, 3),
        (2025, 3, 1),
    ],
    gold.mart_top_account_growth: [(2024, 1, 2), (2025, 2, 1)],
    gold.mart_running_followers: [
        (2024, 1, 2),
        (2024, 2, 1),
        (2025, 2, 2),
        (2025, 3, 1),
    ],
    gold.mart_advertiser_quarterly_spend: [
        ("2024-1", "Acme", 150.0, 135.0),
        ("2025-1", "Acme", 20.0, 18.0),
        (None, "Idle", 0.0, 0.0),
    ],
    gold.mart_post_popularity: [
        *[(*POST_100, "like", 2, 3, 2), (*POST_100, "wow", 1, 3, 2)],
        *[(*POST_101, None, 0, 1, 1), (*POST_102, None, 0, 0, 1)],
    ],
    gold.mart_post_popularity_product: [
        *[(*POST_100, "like", 12, 12, 12), (*POST_100, "wow", 6, 6, 6)],
        *[(*POST_101, None, 0, 1, 1), (*POST_102, None, 0, 0, 1)],
    ],
    gold.mart_user_top_hashtags: [(1, "cats, art"), (2, "art, cats")],
    gold.mart_account_master: [
        (
            1,
            "ann",
            False,
            "Long-term",
            None,
            30,
            None,
            None,
            "2018-05",
            2018,
            None,
            None,
            None,
            None,
            0,
        ),
        (
            2,
            " bo ",
            True,
            "Recent",
            None,
            35,
            None,
            None,
            "2025-05",
            2025,
            None,
            None,
            None,
            None,
            1,
        ),
    ],
    runs.mart_account_master_all: [
        (1, "ann", 0, "as stated", None, 30, None, None, None, False),
        (2, "bo", 1, "as stated", None, 35, None, None, None, True),
        (3, "cy", *[None] * 8),
        (4, "gone", 0, *[None] * 7),
    ],
    reports.report_category_distribution: [
        *[
            ("verification_confidence", None, 2),
            ("is_group", "false", 1),
            ("is_group", "true", 1),
        ],
        *[
            ("account_age_category", "Long-term", 1),
            ("account_age_category", "Recent", 1),
        ],
        *[("potential_bot", "0", 1), ("potential_bot", "1", 1)],
    ],
    reports.report_top_friends: [(1, 1, 40), (2, 2, 35)],
    reports.report_creation_years: [("2025", None), ("2018", "Long-term")],
    reports.advertiser_spend_restatement: [
        ("2024-1", "Acme", 70.0, 150.0),
        ("2025-1", "Acme", None, 20.0),
        (None, "Idle", None, 0.0),
    ],
    reports.post_first_day_engagement: [
        (100, 10, 2, 1, 1),
        (101, 10, 0, 0, 2),
        (102, 30, 0, 0, 1),
    ],
    reports.hashtag_audiences: [("cats", 2, 3), ("art", 2, 2)],
    reports.advertiser_bot_exposure: [(1, 3, 1, 1, 1 / 3), (2, 0, 0, 0, None)],
    notifications.hashtag_post_notifications: [
        (1, 1, 102, JANUARY, "cats"),
        (2, 1, 100, MARCH, "art"),
    ],
}


def make_profile_json(year: int, friends_count: int, is_bot: bool) -> str:
    age = {"createdYear": year, "createdMonth": "5", "accountAgeCategory": "as_stated"}
    profile = {
        "friendsCount": friends_count,
        "accountMetadata": {"accountAge": age},
        "analyticsFlags": {"potentialBot": is_bot},
    }
    return json.dumps(profile)


@pytest.fixture(scope="module")
def network(tmp_path_factory) -> str:
    source_dir = tmp_path_factory.mktemp("network")
    for entity, (columns, latest_rows) in LATEST_ROWS.items():
        for ingest_time, rows in (
            (OLD, OLDER_ROWS.get(entity, [])),
            (NEW, latest_rows),
        ):
            records = (dict(zip(columns.split(), row, strict=True)) for row in rows)
            append_source_rows(
                source_dir,
                entity,
                [(*map(record.get, entity.columns), ingest_time) for record in records],
            )
    documents = [
        (1, make_profile_json(2018, 10, True), OLD),
        (1, make_profile_json(2018, 30, False), NEW),
    ]
    documents.append((2, make_profile_json(2025, 35, True), OLD))
    append_source_rows(
        source_dir,
        entities.PROFILES,
        [
            (user_id, "a.json", doc_no, *rest)
            for doc_no, (user_id, *rest) in enumerate(documents)
        ],
    )
    return str(source_dir)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_expected_rows(spark, network, job):
    assert_rows_equal(job(spark, network), EXPECTED[job])
