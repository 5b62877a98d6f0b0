import pytest

from tests.support import (
    make_account_row,
    assert_rows_equal,
    day,
    create_df,
    append_source_rows,
)
from varve.domain.entities import ACCOUNTS
from varve.domain.expectations import RULES
from varve.operators.conform import find_length_violations
from varve.operators.rules import (
    RuleViolation,
    non_negative,
    not_null,
    positive,
    rule_counts,
)
from varve.plans import quality
from varve.sources.tables import QUARANTINE


def test_number_of_rules_per_action():
    actions = [rule.action for rules in RULES.values() for rule in rules]
    assert {action: actions.count(action) for action in set(actions)} == {
        "warn": 35,
        "drop": 1,
        "fail": 3,
    }


def test_nulls_violate_rules_and_dropped_rows_skip_fail_rules(spark):
    rules = [positive("id"), not_null("id", "drop"), non_negative("id", "fail")]
    assert_rows_equal(
        rule_counts(create_df(spark, "id int", [(None,), (0,), (1,)]), rules),
        [
            ("id", "positive", "warn", 1, 2),
            ("id", "not_null", "drop", 2, 1),
            ("id", "non_negative", "fail", 2, 0),
        ],
    )


def test_fail_rule_violation_reports_rule_name_and_stores_counts(spark, lake):
    append_source_rows(
        lake.source_dir,
        ACCOUNTS,
        [
            make_account_row(1, 0),
            make_account_row(-1, 0),
            make_account_row(None, 0, login=None),
        ],
    )
    with pytest.raises(RuleViolation, match="account_id_non_negative") as exc_info:
        quality.expectations_clean_accounts(spark, lake.source_dir, lake.root)
    assert exc_info.value.failures == {"account_id_non_negative": 1}
    counts_df = (
        lake.table("quality", ACCOUNTS.name).read().filter("column_name = 'account_id'")
    )
    assert_rows_equal(counts_df.select("action", "failed"), [("drop", 1), ("fail", 1)])


def test_quality_gate_stops_publishing_at_first_invalid_load(spark, lake):
    rows = [
        make_account_row(1, 0),
        make_account_row(None, 0, login=None),
        make_account_row(1, 1),
        make_account_row(2, 1, login=None),
        make_account_row(1, 2),
    ]
    load_status_df = quality.publish_valid_loads(
        lake, ACCOUNTS, create_df(spark, ACCOUNTS.schema, rows)
    )
    assert_rows_equal(
        load_status_df.select(
            "ingest_time", "rows_checked", "violations", "status", "broken_rules"
        ),
        [
            (day(0), 1, 0, "published", None),
            (day(1), 2, 1, "stopped", "login_not_null"),
            (day(2), 1, 0, "blocked", None),
        ],
    )
    published_df = lake.table("published", ACCOUNTS.name).read()
    assert_rows_equal(published_df.select("account_id", "ingest_time"), [(1, day(0))])
    assert "password" not in published_df.columns


def test_length_limits_count_characters_and_ignore_trailing_spaces(spark):
    df = create_df(
        spark,
        "n int, a string, b string",
        [(0, "🙂🙂  ", None), (1, " ab", "ab"), (2, "abc", "ab\t")],
    )
    assert_rows_equal(
        df.select("n", find_length_violations({"a": 2, "b": 2})),
        [(0, None), (1, "a"), (2, "a,b")],
    )


def test_ads_exceeding_length_limits_are_quarantined(spark, awkward_dir, lake):
    ads_df = quality.conform_advertisements(spark, awkward_dir, lake.root)
    table = lake.table("conformed", "advertisements")
    assert_rows_equal(table.read(), ads_df.filter("too_long IS NULL"))
    assert_rows_equal(table.read(QUARANTINE), ads_df.filter("too_long IS NOT NULL"))
