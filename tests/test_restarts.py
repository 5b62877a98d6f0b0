"""Tests that incremental runs match a single full run, regardless of arrival order or interruptions."""

import os
import shutil
from datetime import timedelta
from itertools import batched, pairwise
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import (
    make_account_row,
    assert_rows_equal,
    day,
    interrupted_before_publishing,
    append_source_rows,
    run_sql,
    settings,
    read_source_rows,
    to_tuples,
)
from varve.domain.entities import (
    ACCOUNT_CHANGES,
    ACCOUNTS,
    CALENDAR,
    COMMENTS,
    FOLLOWS,
    HASHTAGS,
    POSTS,
    PROFILES,
    REACTIONS,
    SOURCES,
)
from varve.operators.rules import RuleViolation
from varve.plans import audits, audits_sql, marts_sql, runs, runs_sql
from varve.plans.quality import publish_valid_loads
from varve.plans.silver import build_load_report, merge_source
from varve.plans.views import register_tables
from varve.sources.tables import CLOSED, QUARANTINE, find_tables
from varve.streaming import (
    capture_sql,
    change_feed_sql,
    counts,
    counts_sql,
    feed_sql,
    histories,
    histories_sql,
)
from varve.streaming.capture import capture_account_history
from varve.streaming.change_feed import refresh_change_feed, reactions_change_feed
from varve.streaming.change_history import ChangeHistory
from varve.streaming.feed import ingest_feed

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def by_time(rows):
    """Split rows into three chronological batches with non-overlapping ingest times."""
    return [
        [row for row in rows if day(start) <= row[-1] < day(end)]
        for start, end in ((0, 25), (25, 45), (45, 99))
    ]


def mixed(rows):
    """Split rows round-robin into three batches, spreading each load across them."""
    return [rows[offset::3] for offset in range(3)]


def newest_first(rows):
    return by_time(rows)[::-1]


def with_stragglers(rows):
    """Split rows into chronological batches, delaying every tenth row until the last batch."""
    first, second, third = by_time([row for i, row in enumerate(rows) if i % 10])
    return [first, second, third + rows[::10]]


def table_versions(spark, folder):
    return {
        table.path: (table.sections, table.progress)
        for table in find_tables(spark, folder)
    }


def corrupt_file(file):
    """Overwrite a file with zeros, preserving its size and modification time so it appears unchanged."""
    original_stat = file.stat()
    file.write_bytes(bytes(original_stat.st_size))
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_merge_and_load_report_skip_files_from_earlier_loads(lake):
    for load_day in range(2):
        source_file = append_source_rows(
            lake.source_dir,
            FOLLOWS,
            [(1, other_id, 0, "", "", day(load_day)) for other_id in (2, 3 + load_day)],
        )
        partition_file = (
            source_file.parent
            / f"ingest_time={day(load_day):%Y-%m-%d %H%%3A%M%%3A%S.%f}"
            / source_file.name
        )
        partition_file.parent.mkdir()
        source_file.rename(partition_file)
        report_rows = to_tuples(
            build_load_report(lake, {FOLLOWS: merge_source(lake, FOLLOWS)}).select(
                "inserted", "unchanged"
            )
        )
        corrupt_file(partition_file)
    assert sorted(report_rows) == [(1, 1), (2, 0)]


def test_archived_loads_remain_in_history_and_load_report(lake):
    for load_day, tag in enumerate("abb"):
        source_file = append_source_rows(
            lake.source_dir, HASHTAGS, [(1, tag, 0, day(load_day))]
        )
        report_df = build_load_report(lake, {HASHTAGS: merge_source(lake, HASHTAGS)})
        source_file.rename(source_file.with_name(f"_archived-{source_file.name}"))
    metrics_df = report_df.select("ingest_time", "inserted", "updated", "unchanged")
    assert_rows_equal(
        metrics_df, [(day(0), 1, 0, 0), (day(1), 0, 1, 0), (day(2), 0, 0, 1)]
    )


def test_current_files_have_disjoint_key_ranges_after_each_merge(spark, lake):
    for load_day in range(2):
        append_source_rows(
            lake.source_dir,
            HASHTAGS,
            [
                (key * 7 % 999, f"{key % 5 * load_day}", 0, day(load_day))
                for key in range(900)
            ],
        )
        with settings(spark, NO_COALESCE_CONF):
            current_df = merge_source(lake, HASHTAGS).current()
        file_ranges_df = current_df.groupBy("_metadata.file_path").agg(
            F.min("hashtag_id"), F.max("hashtag_id")
        )
        ranges = sorted(row[1:] for row in to_tuples(file_ranges_df))
        assert len(ranges) > 3 and all(
            prev[1] < curr[0] for prev, curr in pairwise(ranges)
        )


def test_audit_from_stored_histories_matches_reference_sql(spark, awkward_dir, lake):
    timeline_df = audits.account_master_timeline(spark, awkward_dir, lake.root)
    assert all("/silver/" in file_path for file_path in timeline_df.inputFiles())
    assert_rows_equal(timeline_df, run_sql(audits_sql.ACCOUNT_TIMELINE, awkward_dir))


def test_merge_does_not_rewrite_closed_versions(lake):
    closed_folders = []
    for load_day in range(3):
        append_source_rows(
            lake.source_dir, HASHTAGS, [(1, f"tag {load_day}", 0, day(load_day))]
        )
        closed_folders.append(merge_source(lake, HASHTAGS).folders("closed"))
    assert closed_folders[2][:-1] == closed_folders[1] != []


def test_medallion_run_resumes_after_interruptions(spark, awkward_dir, lake):
    batches_by_entity = {
        entity: by_time(read_source_rows(awkward_dir, entity)) for entity in SOURCES
    }
    for entity, (first, _, _) in batches_by_entity.items():
        append_source_rows(lake.source_dir, entity, first)
    with interrupted_before_publishing("silver/posts"):
        runs.medallion_run(spark, lake.source_dir, lake.root)
    assert not Path(lake.root, "gold").exists()

    for entity, (_, second, third) in batches_by_entity.items():
        append_source_rows(lake.source_dir, entity, second + third)
    silver_versions = table_versions(spark, f"{lake.root}/silver")
    with interrupted_before_publishing("staging/reactions"):
        runs.medallion_run(spark, lake.source_dir, lake.root)
    assert table_versions(spark, f"{lake.root}/silver") == silver_versions

    expected = run_sql(runs_sql.MEDALLION_ROW_COUNTS, awkward_dir)
    assert_rows_equal(runs.medallion_run(spark, lake.source_dir, lake.root), expected)
    assert_rows_equal(
        lake.table("gold", "post_popularity_score").read(),
        run_sql(marts_sql.POST_POPULARITY, awkward_dir),
    )
    assert_rows_equal(
        lake.table("gold", "account_master_view").read(),
        run_sql(marts_sql.ACCOUNT_MASTER, awkward_dir),
    )

    versions_before = table_versions(spark, lake.root)
    assert_rows_equal(runs.medallion_run(spark, lake.source_dir, lake.root), expected)
    rewritten_paths = {
        path
        for path, state in table_versions(spark, lake.root).items()
        if state != versions_before[path]
    }
    assert rewritten_paths == table_versions(spark, f"{lake.root}/gold").keys()


def test_feed_ingests_each_document_exactly_once(awkward_dir, lake):
    first, second, third = mixed(read_source_rows(awkward_dir, PROFILES))
    append_source_rows(lake.source_dir, PROFILES, first)
    ingest_feed(lake)
    append_source_rows(lake.source_dir, PROFILES, second)
    with interrupted_before_publishing("bronze/account_details"):
        ingest_feed(lake)
    append_source_rows(lake.source_dir, PROFILES, third)
    bronze, staging = ingest_feed(lake)
    assert_rows_equal(
        staging.read().drop("sha_key"), run_sql(feed_sql.FLAT_DOCUMENTS, awkward_dir)
    )
    valid_count = len(first + second + third) - bronze.read(QUARANTINE).count()
    assert bronze.read().count() == staging.read().count() == valid_count


@pytest.mark.parametrize("waves", [by_time, mixed, newest_first, with_stragglers])
def test_streaming_history_handles_out_of_order_data_and_restart(
    awkward_dir, lake, waves
):
    first, second, third = waves(read_source_rows(awkward_dir, COMMENTS))
    append_source_rows(lake.source_dir, COMMENTS, first)
    histories.sync_source_history(lake, COMMENTS)
    append_source_rows(lake.source_dir, COMMENTS, second)
    with interrupted_before_publishing("silver/post_comments"):
        histories.sync_source_history(lake, COMMENTS)
    append_source_rows(lake.source_dir, COMMENTS, third)
    history = histories.sync_source_history(lake, COMMENTS)
    assert_rows_equal(
        history.versions.read(), run_sql(histories_sql.COMMENT_VERSIONS, awkward_dir)
    )
    rule_totals_df = (
        history.rule_counts.read()
        .groupBy("column_name", "rule")
        .agg(F.expr("sum(passed + failed) AS rows"))
    )
    assert_rows_equal(
        rule_totals_df.select("rows").distinct(), [(len(first + second + third),)]
    )


def test_batch_rewrites_only_files_containing_its_keys(spark, lake):
    def sync_and_list_files(rows):
        append_source_rows(lake.source_dir, HASHTAGS, rows)
        return set(
            histories.sync_source_history(lake, HASHTAGS).versions.read().inputFiles()
        )

    with settings(spark, NO_COALESCE_CONF):
        files_before = sync_and_list_files(
            [
                (key, f"tag {load_day}", 0, day(load_day))
                for key in range(800)
                for load_day in (1, 2)
            ]
        )
    assert len(files_before) == 16
    assert (
        len(
            files_before
            - sync_and_list_files([(1, "renamed", 0, day(3)), (2, "late", 0, day(0))])
        )
        == 2
    )
    versions_df = histories.sync_source_history(lake, HASHTAGS).versions.read()
    assert versions_df.count() == 1602
    assert_rows_equal(
        versions_df.filter("hashtag_id = 2").select(
            "tag_text", "valid_from", "valid_to"
        ),
        [("late", day(0), day(1)), ("tag 1", day(1), day(2)), ("tag 2", day(2), None)],
    )


def test_in_order_batch_does_not_read_closed_versions_or_change_log(lake):
    append_source_rows(
        lake.source_dir, HASHTAGS, [(1, "a", 0, day(0)), (1, "b", 0, day(1))]
    )
    history = histories.sync_source_history(lake, HASHTAGS)
    [closed_folder] = history.versions.folders(CLOSED)
    for file in (
        *Path(history.versions.path, closed_folder).glob("*.parquet"),
        *Path(history.log.path).rglob("*.parquet"),
    ):
        corrupt_file(file)
    append_source_rows(lake.source_dir, HASHTAGS, [(1, "c", 0, day(2))])
    assert_rows_equal(
        histories.sync_source_history(lake, HASHTAGS).open_versions(),
        [(1, "c", 0, day(2), None)],
    )


def test_late_key_lookup_prunes_change_log_scan(spark, lake):
    append_source_rows(
        lake.source_dir,
        HASHTAGS,
        [(key * 7919 % 200_000, "a", key, day(1)) for key in range(200_000)],
    )
    log_df = histories.sync_source_history(lake, HASHTAGS).logged(
        spark.range(5, 200_000, 199_000).toDF("hashtag_id")
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert sorted(row.hashtag_id for row in log_df.collect()) == [5, 199_005]
    scan = log_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 50_000


def test_change_reverted_within_batch_still_creates_versions(lake):
    for batch in (
        [(1, "a", 0, day(0))],
        [(1, "a", 0, day(1)), (1, "b", 0, day(2)), (1, "a", 0, day(3))],
    ):
        append_source_rows(lake.source_dir, HASHTAGS, batch)
        versions_df = histories.sync_source_history(lake, HASHTAGS).versions.read()
    assert_rows_equal(
        versions_df.select("tag_text", "valid_from", "valid_to"),
        [("a", day(0), day(2)), ("b", day(2), day(3)), ("a", day(3), None)],
    )


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_history_handles_out_of_order_and_duplicate_deletes(
    spark, awkward_dir, lake, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(
        "varve.streaming.change_history.MAX_BROADCAST_KEYS", broadcast_keys
    )
    changes_df = reactions_change_feed(spark, awkward_dir).filter(
        "change_type <> 'update_preimage'"
    )
    changes_df = changes_df.withColumns({"revision": F.lit(1), "stands": F.lit(True)})
    history = ChangeHistory(
        lake, "reactions", changes_df, histories.REACTION_FEED_TRACKING
    )
    history.apply(changes_df.filter("change_type = 'delete'"))
    history.apply(changes_df)
    assert_rows_equal(
        history.versions.read(),
        run_sql(histories_sql.REACTION_VERSIONS_WITH_DELETES, awkward_dir),
    )


def assert_feed_and_consumers_catch_up(spark, lake, batches, full_source_dir):
    for batch in batches:
        append_source_rows(lake.source_dir, REACTIONS, batch)
        reaction_counts_df = counts.stream_post_reaction_counts(
            spark, lake.source_dir, lake.root
        )
        versions_df = histories.stream_apply_changes_with_deletes(
            spark, lake.source_dir, lake.root
        )
    assert_rows_equal(
        refresh_change_feed(lake, REACTIONS).read(),
        run_sql(change_feed_sql.REACTION_CHANGES, full_source_dir),
    )
    assert_rows_equal(
        reaction_counts_df, run_sql(counts_sql.POST_REACTION_COUNTS, full_source_dir)
    )
    assert_rows_equal(
        versions_df,
        run_sql(histories_sql.REACTION_VERSIONS_WITH_DELETES, full_source_dir),
    )


@pytest.mark.parametrize("waves", [by_time, mixed, newest_first])
def test_change_feed_and_consumers_handle_out_of_order_data_and_restart(
    spark, awkward_dir, lake, waves
):
    first_batch, *remaining_batches = waves(read_source_rows(awkward_dir, REACTIONS))
    append_source_rows(lake.source_dir, REACTIONS, first_batch)
    with interrupted_before_publishing("changes/reactions"):
        refresh_change_feed(lake, REACTIONS)
    assert_feed_and_consumers_catch_up(spark, lake, remaining_batches, awkward_dir)


def test_change_feed_processes_sample_reactions_in_file_order(spark, data_dir, lake):
    rows = read_source_rows(f"{data_dir}/sf0.01", REACTIONS)
    assert_feed_and_consumers_catch_up(
        spark, lake, batched(rows, len(rows) // 4 + 1), f"{data_dir}/sf0.01"
    )


def test_cdc_history_handles_out_of_order_changes_and_restart(spark, awkward_dir, lake):
    first, second, third = mixed(read_source_rows(awkward_dir, ACCOUNT_CHANGES))
    append_source_rows(
        lake.source_dir, ACCOUNTS, read_source_rows(awkward_dir, ACCOUNTS)
    )
    append_source_rows(lake.source_dir, ACCOUNT_CHANGES, first + second)
    capture_account_history(spark, lake.source_dir, lake.root)
    append_source_rows(lake.source_dir, ACCOUNT_CHANGES, second + third)
    with interrupted_before_publishing("silver/account_user_changes"):
        capture_account_history(spark, lake.source_dir, lake.root)
    history_df = capture_account_history(spark, lake.source_dir, lake.root)
    assert_rows_equal(
        history_df, run_sql(capture_sql.CAPTURED_ACCOUNT_VERSIONS, awkward_dir)
    )
    assert not any(
        "password" in table.schema.names for table in find_tables(spark, lake.root)
    )


def test_quality_gate_retains_published_loads_without_expiring_them(lake):
    batches = (
        [make_account_row(1, 0), make_account_row(2, 1)],
        [make_account_row(3, 2)],
        [make_account_row(4, 1)],
    )
    batches += (
        [make_account_row(5, 3), make_account_row(-6, 4), make_account_row(7, 5)],
    )
    for batch, expected_count in zip(batches, (2, 3, 4, 5)):
        append_source_rows(lake.source_dir, ACCOUNTS, batch)
        publish_valid_loads(lake, ACCOUNTS, lake.source(ACCOUNTS))
        table = lake.table("published", ACCOUNTS.name)
        assert_rows_equal(
            table.read().select("account_id"), [(i + 1,) for i in range(expected_count)]
        )
        active_files = " ".join(table.read().inputFiles())
        assert not any(
            folder in active_files for folder in table.expired_folders(timedelta(0))
        )
    assert len(table.folders()) == 2


def test_views_show_refreshed_data_only_after_reregistration(spark, lake):
    lake.table("gold", "numbers").replace(spark.range(1))
    assert register_tables(spark, lake.root) == ["gold_numbers"]
    lake.table("gold", "numbers").replace(spark.range(2))
    assert spark.table("gold_numbers").count() == 1
    register_tables(spark, lake.root)
    assert spark.table("gold_numbers").count() == 2


@pytest.mark.parametrize(
    "faulty",
    [make_account_row(-5, 1), make_account_row(5, 1, login=None)],
    ids=["negative id", "null login"],
)
def test_fail_rule_violation_leaves_streaming_account_master_readable(
    spark, lake, faulty
):
    append_source_rows(lake.source_dir, PROFILES, [])
    append_source_rows(
        lake.source_dir,
        ACCOUNTS,
        [make_account_row(1, 0), make_account_row(None, 0, login=None)],
    )
    runs.mart_account_master_all(spark, lake.source_dir, lake.root)
    append_source_rows(lake.source_dir, ACCOUNTS, [faulty])
    with pytest.raises(RuleViolation):
        runs.mart_account_master_all(spark, lake.source_dir, lake.root)
    assert_rows_equal(
        lake.table("streaming/gold", "account_master_view").read().select("account_id"),
        [(1,)],
    )


@pytest.mark.parametrize(
    ("count", "entity", "last_table", "statement"),
    [
        (
            counts.count_followers,
            FOLLOWS,
            "counted_follows",
            counts_sql.FOLLOWER_COUNTS,
        ),
        (
            counts.count_rule_outcomes,
            REACTIONS,
            "reaction_rules",
            counts_sql.REACTION_RULE_OUTCOMES,
        ),
    ],
    ids=["followers", "rule outcomes"],
)
def test_running_counts_process_each_row_exactly_once(
    awkward_dir, lake, count, entity, last_table, statement
):
    append_source_rows(
        lake.source_dir, CALENDAR, read_source_rows(awkward_dir, CALENDAR)
    )
    for batch in mixed(read_source_rows(awkward_dir, entity)):
        append_source_rows(lake.source_dir, entity, batch)
    lake.files_per_batch = 1
    with interrupted_before_publishing(last_table):
        count(lake)
    assert_rows_equal(count(lake), run_sql(statement, awkward_dir))


def test_fail_rule_violation_leaves_history_and_gold_unchanged(
    spark, awkward_dir, lake
):
    shutil.copytree(awkward_dir, lake.source_dir)
    runs.declarative_refresh(spark, lake.source_dir, lake.root)
    assert "password" not in lake.table("streaming/silver", ACCOUNTS.name).schema.names
    versions_before = table_versions(spark, lake.root)
    append_source_rows(
        lake.source_dir,
        ACCOUNTS,
        [make_account_row(500, 99), make_account_row(501, 99, login=None)],
    )
    with pytest.raises(RuleViolation, match="login_not_null"):
        runs.declarative_refresh(spark, lake.source_dir, lake.root)
    assert table_versions(spark, lake.root) == versions_before


def test_stream_fails_when_source_is_missing(lake):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        histories.sync_source_history(lake, POSTS)
