import json
from datetime import datetime

from tests.support import (
    make_account_row,
    assert_rows_equal,
    append_source_rows,
    run_sql,
)
from varve import cli
from varve.domain.entities import ACCOUNTS
from varve.plans import marts_sql


def test_options_are_derived_from_job_parameters():
    parse = cli.build_parser().parse_args
    as_of_args = parse(
        ["history_posts_as_of", "--source-dir", "in", "--moment", "2026-03-01"]
    )
    scoring_args = parse(["bot_score_accounts", "--source-dir", "in", "--no-retrain"])
    assert (as_of_args.source_dir, as_of_args.moment) == ("in", datetime(2026, 3, 1))
    assert (scoring_args.lake_dir, scoring_args.retrain) == (None, False)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert {
        "medallion_run",
        "extract_database",
        "compact_lake",
    } <= cli.discover_jobs().keys()
    assert all(name in help_text for name in cli.discover_jobs())


def test_output_option_writes_full_result(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "edges")
    assert (
        cli.main(
            ["mart_follow_edges", "--source-dir", awkward_dir, "--output", output_path]
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(output_path), run_sql(marts_sql.FOLLOW_EDGES, awkward_dir)
    )


def test_failed_expectation_prints_error_and_exits_nonzero(lake, capsys):
    append_source_rows(lake.source_dir, ACCOUNTS, [make_account_row(-1, 0)])
    assert (
        cli.main(["expectations_clean_accounts", "--source-dir", lake.source_dir]) == 1
    )
    assert "account_id_non_negative (1 rows)" in capsys.readouterr().err


def test_landing_files_are_loaded_into_account_details_history(lake, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # These profiles are synthetic test data.
    documents_by_file = {
        "a.json": [
            {"userId": 1, "friendsCount": 9},
            {"userId": "1", "friendsCount": 2},
            {"userId": 2},
        ],
        "b.json": [
            {"userId": 1, "friendsCount": "3", "analyticsFlags": {"potentialBot": 1}}
        ],
    }
    for file_name, documents in documents_by_file.items():
        (landing_dir / file_name).write_text(json.dumps(documents, indent=1))
        cli.main(
            [
                "extract_profile_files",
                "--source-dir",
                lake.source_dir,
                "--landing-dir",
                str(landing_dir),
            ]
        )
    cli.main(
        [
            "silver_account_details_history",
            "--source-dir",
            lake.source_dir,
            "--lake-dir",
            lake.root,
        ]
    )
    history_df = lake.table("silver", "account_details").read()
    assert_rows_equal(
        history_df.select("user_id", "friends_count", "potential_bot", "is_current"),
        [(1, 2, None, False), (1, None, 1, True), (2, None, None, True)],
    )
