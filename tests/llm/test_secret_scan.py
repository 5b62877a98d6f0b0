"""Tests for secret scanning. All keys, tokens and passwords here are synthetic."""

import random
import re
from dataclasses import replace
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    create_documents_df,
    edge_case_rows,
    read_sample_rows,
    write_documents,
)
from tests.support import SimulatedFailure, assert_rows_equal, create_df
from varve.llm import queries, secret_scan
from varve.llm.secret_scan import BASE_RULES, FORMAT_RULES, SecretLedger

VERSION_SCHEMA = "path string, commit int, body string"
FRAGMENTS = (
    *(
        "password",
        "Secret",
        "TOKEN",
        "api_key",
        "apiKey",
        "ſecret",
        "=",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "🙂",
    ),
    *("abc", "made-up", "AKIA", "EXAMPLE0", "0123456789ab", "0123456789ab"),
)
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def reference_spans(text):
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (regex, group, min_chars)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_chars
    )
    return [span for _, _, span in spans]


@pytest.fixture
def ledger(spark, tmp_path):
    return SecretLedger(spark, str(tmp_path / "ledger"))


def count_scanned_pairs(ledger):
    return ledger.entries().select(F.explode("rules")).count()


def test_secret_findings_query_matches_reference(spark, data_dir, tmp_path):
    rng = random.Random(1)
    rows = read_sample_rows(data_dir) + edge_case_rows()
    rows += [(3000 + n, "".join(rng.choices(FRAGMENTS, k=60))) for n in range(300)]
    rows += [
        *rows[-3:],
        (4000, "é token=made-up " * 10_000),
        (4001, "f" * 200_000),
        (4002, "secret=token:abcdefg"),
    ]

    def summarize_spans(spans):
        counts = (
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_RULES
        )
        return *counts, sha256(",".join(spans).encode()).hexdigest(), ",".join(spans)

    expected = [
        (doc_id, *summarize_spans(reference_spans(text))) for doc_id, text in rows
    ]
    assert all(any(row[column] for row in expected) for column in (1, 2, 3))
    assert_rows_equal(
        queries.secret_findings(spark, write_documents(tmp_path, rows)), expected
    )
    assert_rows_equal(queries.secret_findings(spark, write_documents(tmp_path, [])), [])


def test_detects_all_known_secret_formats(spark, ledger):
    examples = {
        "private_key": "-----BEGIN TEST PRIVATE KEY-----\nXXXX\n-----END TEST PRIVATE KEY-----",
        "web_token": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
        "github_token": "ghp_" + "X" * 36,
        "slack_token": "xoxb-" + "X" * 12,
        "google_key": "AIza" + "X" * 35,
        "stripe_key": "sk_live_" + "X" * 16,
        "url_password": "https://someone:made-up@example.org/",
        "bearer": "Authorization: Bearer " + "X" * 20,
    }
    scanned = ledger.scan(
        create_documents_df(spark, list(enumerate(examples.values())))
    )
    assert list(examples) == [rule.kind for rule in FORMAT_RULES]
    assert_rows_equal(
        scanned.select("place.doc_id", "findings.kind"),
        [(n, [kind]) for n, kind in enumerate(examples)],
    )


def test_incremental_scan_processes_only_new_blob_rule_pairs(spark, ledger):
    def scan_versions(rows, rules):
        return ledger.scan(
            create_df(spark, VERSION_SCHEMA, rows), rules, "body"
        ).select("place.*", "findings.kind")

    history = [
        ("a", 1, "token=made-up"),
        ("copy", 1, "token=made-up"),
        ("a", 2, "removed"),
        (None, None, None),
    ]
    expected = [
        ("a", 1, ["assign"]),
        ("copy", 1, ["assign"]),
        ("a", 2, []),
        (None, None, []),
    ]
    for _ in range(2):
        assert_rows_equal(scan_versions(history, BASE_RULES), expected)
        assert count_scanned_pairs(ledger) == 3 * 3

    history += [("moved", 3, "token=made-up"), ("b", 3, "0" * 24)]
    assert_rows_equal(
        scan_versions(history, BASE_RULES),
        [*expected, ("moved", 3, ["assign"]), ("b", 3, ["hex"])],
    )
    assert count_scanned_pairs(ledger) == 4 * 3

    stricter_rules = [replace(BASE_RULES[0], min_chars=8), *BASE_RULES[1:]]
    assert_rows_equal(
        scan_versions(history, stricter_rules).filter("size(kind) > 0"),
        [("b", 3, ["hex"])],
    )
    assert count_scanned_pairs(ledger) == 4 * 3 + 4


def test_failed_scan_commits_nothing_and_can_be_retried(spark, ledger, monkeypatch):
    def simulate_failure(*_):
        raise SimulatedFailure

    versions = create_documents_df(spark, [(1, "token=made-up")])
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(secret_scan.files, "move_into_place", simulate_failure)
        ledger.scan(versions)
    assert count_scanned_pairs(ledger) == 0
    assert_rows_equal(
        ledger.scan(versions).select("findings.start", "findings.end"), [([0], [13])]
    )
