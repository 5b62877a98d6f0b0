"""Tests for the SCD Type 2 operators, using handwritten cases and a row-by-row reference model."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    day,
    executed_plan,
    create_df,
    day_to_micros,
    to_tuples,
)
from varve.domain.entities import ACCOUNTS, HASHTAGS, POST_HASHTAGS
from varve.domain.staging import deduplicate_per_load, recompute_row_hash, stage_rows
from varve.operators.keys import deduplicate_by_key, get_latest_per_key
from varve.operators.loads import find_first_pending_load, build_load_sequence
from varve.operators.temporal import as_of, check_history_integrity
from varve.operators.versions import OPEN_VALID_TO, apply_changes, merge_snapshots
from varve.session import materialize

MANY_DAYS = range(11)


def merge_extracts(spark, entity, rows, days, current_df=None, absence_deletes=True):
    extracts_df = create_df(
        spark, entity.schema, [row for row in rows if row[-1] in map(day, days)]
    )
    loads = build_load_sequence(extracts_df) if absence_deletes else None
    return merge_snapshots(
        current_df,
        stage_rows(entity, deduplicate_per_load(entity, extracts_df)),
        entity.keys,
        loads,
    )


def random_extracts(seed):
    """Generate one random extract per day, each mapping hashtag ID to tag text."""
    rng = random.Random(seed)
    tags = (None, "a", "a", "a", "b")
    return [
        {key: rng.choice(tags) for key in range(30) if rng.random() < 0.8}
        for _ in MANY_DAYS
    ]


def extract_rows(extracts):
    return [
        (key, tag, 1, day(load_day))
        for load_day, extract in enumerate(extracts)
        for key, tag in extract.items()
    ]


def expected_history(extracts, absence_deletes):
    closed, current = [], {}
    for load_day, extract in enumerate(extracts):
        for key, (tag, valid_from) in list(current.items()):
            if extract[key] != tag if key in extract else absence_deletes:
                closed.append((key, tag, valid_from, day(load_day)))
                del current[key]
        current = {key: (tag, day(load_day)) for key, tag in extract.items()} | current
    return closed + [
        (key, tag, valid_from, OPEN_VALID_TO)
        for key, (tag, valid_from) in current.items()
    ]


def test_deduplicate_keeps_max_row_with_nulls_first_and_binary_string_order(spark):
    rows = [
        (1, None, 9),
        (1, "", 0),
        (2, "￮", 1),
        (2, "🙂", None),
        (3, "a", 1),
        (3, "a", 2),
        (None, "z", 0),
    ]
    deduplicated_df = deduplicate_by_key(
        create_df(spark, "id bigint, tag string, n int", rows), ["id"]
    )
    assert_rows_equal(deduplicated_df, [(1, "", 0), (2, "🙂", None), (3, "a", 2)])


def test_latest_per_key_does_not_forward_fill_nulls(spark):
    df = create_df(
        spark, HASHTAGS.schema, [(1, "old", 5, day(0)), (1, None, None, day(1))]
    )
    assert_rows_equal(get_latest_per_key(df, HASHTAGS.keys), [(1, None, None, day(1))])


def test_snapshot_merge_handles_all_transitions(spark):
    daily_tags_by_key = {1: "aaa", 2: "aba", 3: "a--", 4: "a-a", 5: "--a"}
    rows = [
        (key, tag, 0, day(load_day))
        for key, tags in daily_tags_by_key.items()
        for load_day, tag in enumerate(tags)
        if tag != "-"
    ]
    assert_rows_equal(
        merge_extracts(spark, HASHTAGS, rows, range(3)).drop(
            "first_use_time", "sha_key"
        ),
        [
            (1, "a", day(0), OPEN_VALID_TO, True, None),
            (2, "a", day(0), day(1), False, "updated"),
            (2, "b", day(1), day(2), False, "updated"),
            (2, "a", day(2), OPEN_VALID_TO, True, None),
            (3, "a", day(0), day(1), False, "deleted"),
            (4, "a", day(0), day(1), False, "deleted"),
            (4, "a", day(2), OPEN_VALID_TO, True, None),
            (5, "a", day(2), OPEN_VALID_TO, True, None),
        ],
    )


def test_composite_key_columns_are_compared_individually(spark):
    history_df = merge_extracts(
        spark, POST_HASHTAGS, [(1, 23, day(0)), (12, 3, day(1))], range(2)
    )
    assert_rows_equal(
        history_df.select("post_id", "hashtag_id", "valid_to"),
        [(1, 23, day(1)), (12, 3, OPEN_VALID_TO)],
    )


@pytest.mark.parametrize("absence_deletes", [True, False])
@pytest.mark.parametrize(
    "passes", [[MANY_DAYS], [MANY_DAYS[:4], MANY_DAYS[4:5], MANY_DAYS[5:]]], ids=len
)
def test_merge_matches_reference_model_regardless_of_batching(
    spark, passes, absence_deletes
):
    extracts = random_extracts(seed=1)
    columns = ("hashtag_id", "tag_text", "valid_from", "valid_to")
    closed_rows, current_df = [], None
    for days in passes:
        versions_df = materialize(
            merge_extracts(
                spark,
                HASHTAGS,
                extract_rows(extracts),
                days,
                current_df,
                absence_deletes,
            )
        )
        closed_rows += to_tuples(versions_df.filter("NOT is_current").select(*columns))
        current_df = versions_df.filter("is_current")
    actual = closed_rows + to_tuples(current_df.select(*columns))
    expected = expected_history(extracts, absence_deletes)
    assert len(actual) == len(expected) and set(actual) == set(expected)


def test_only_tracked_column_changes_and_deletes_close_versions(spark):
    events = [
        ("a", 1, False),
        ("a", None, None),
        ("b", 3, False),
        ("b", 3, True),
        ("b", 4, False),
    ]
    changes_df = create_df(
        spark,
        "id bigint, tracked string, other int, gone boolean, ingest_time timestamp",
        [(1, *event, day(offset)) for offset, event in enumerate(events)],
    )
    versions_df = apply_changes(
        None,
        changes_df,
        ["id"],
        tracked=["tracked"],
        deletes=F.col("gone"),
        omitted=["gone"],
    )
    assert_rows_equal(
        versions_df,
        [
            (1, "a", None, day(0), day(2)),
            (1, "b", 3, day(2), day(3)),
            (1, "b", 4, day(4), None),
        ],
    )
    assert [as_of(versions_df, day(offset)).count() for offset in (-1, 2, 3, 9)] == [
        0,
        1,
        0,
        1,
    ]


def test_integrity_check_detects_each_violation_type(spark):
    versions_by_key = {
        "comes back": [("a", 0, 1), ("a", 2, 9)],
        "two current": [("a", 0, 9), ("b", 1, 2), ("c", 3, 9)],
        "empty": [("a", 1, 1)],
        "redundant": [("a", 0, 1), ("a", 1, 9)],
    }
    rows = [
        (key, sha, day(start), day(end))
        for key, versions in versions_by_key.items()
        for sha, start, end in versions
    ]
    history_df = create_df(
        spark,
        "id string, sha_key string, valid_from timestamp, valid_to timestamp",
        rows,
    )
    metrics = check_history_integrity(history_df, ["id"]).first().asDict()
    assert metrics == {
        "keys": 4,
        "versions": 8,
        "comebacks": 1,
        "overlapping": 2,
        "empty": 1,
        "redundant": 1,
    }


def test_hourly_bucketing_produces_same_versions_for_hot_key(spark):
    rng = random.Random(3)
    timestamps = (
        day(0) + timedelta(minutes=minutes) for minutes in rng.sample(range(900), 300)
    )
    rows = [
        (rng.choice((1, 1, 1, 2)), rng.choice("aaaaaaaab"), rng.random(), timestamp)
        for timestamp in timestamps
    ]
    changes_df = create_df(
        spark, "id bigint, tracked string, other double, ingest_time timestamp", rows
    )
    expected_df = apply_changes(None, changes_df, ["id"], tracked=["tracked"])
    assert_rows_equal(
        apply_changes(None, changes_df, ["id"], tracked=["tracked"], continuous=True),
        expected_df,
    )


def ledger(spark, row_counts):
    return create_df(
        spark,
        "ingest_time timestamp, row_count bigint",
        [(day(load_day), row_count) for load_day, row_count in row_counts.items()],
    )


@pytest.mark.parametrize(
    ("available", "applied", "first"),
    [
        ({1: 5, 2: 5}, {1: 5, 2: 5}, None),
        ({2: 5, 3: 5}, {1: 5, 2: 5}, day_to_micros(3)),
        ({1: 5, 2: 5, 3: 5}, {1: 5, 3: 5}, day_to_micros(2)),
        ({1: 6, 2: 5}, {1: 5, 2: 5}, day_to_micros(1)),
    ],
    ids=["nothing new", "old load archived", "load out of order", "late rows"],
)
def test_find_first_pending_load(spark, available, applied, first):
    assert (
        find_first_pending_load(ledger(spark, available), ledger(spark, applied))
        == first
    )


def test_late_rows_are_rejected_when_later_loads_are_missing(spark):
    with pytest.raises(ValueError, match="no longer holds"):
        find_first_pending_load(ledger(spark, {1: 6}), ledger(spark, {1: 5, 2: 5}))


def test_merge_does_not_shuffle_recomputable_hashes(spark):
    rows = [
        (key, tag, None, day(load_day))
        for key in (1, 2)
        for load_day, tag in enumerate(["a", "a", None, ""])
    ]
    staged_df = stage_rows(
        HASHTAGS, materialize(create_df(spark, HASHTAGS.schema, rows))
    )
    merged_df = merge_snapshots(
        None,
        staged_df,
        HASHTAGS.keys,
        None,
        clustered=True,
        rehash=recompute_row_hash(HASHTAGS, staged_df),
    )
    post_shuffle_plan, pre_shuffle_plan = executed_plan(merged_df).split(
        "Exchange rangepartitioning"
    )
    assert "sha2" in post_shuffle_plan and "sha2" not in pre_shuffle_plan
    assert_rows_equal(merged_df, merge_snapshots(None, staged_df, HASHTAGS.keys, None))
    assert (
        recompute_row_hash(
            ACCOUNTS, stage_rows(ACCOUNTS, create_df(spark, ACCOUNTS.schema, []))
        )
        is None
    )


def test_integrity_check_shuffles_binary_hashes_without_collisions(spark):
    hashes = ["0a", "0A", "a", "61", "zz", "zy", "", None]
    pairs = [(first, second) for first in hashes for second in hashes]
    rows = [
        (key, sha, day(start), day(start + 1))
        for key, pair in enumerate(pairs)
        for start, sha in enumerate(pair)
    ]
    history_df = materialize(
        create_df(
            spark,
            "id int, sha_key string, valid_from timestamp, valid_to timestamp",
            rows,
        )
    )
    metrics_df = check_history_integrity(history_df, ["id"])
    assert (
        "unhex" in executed_plan(metrics_df).partition("Exchange hashpartitioning")[2]
    )
    assert metrics_df.first().redundant == len(hashes) - 1
