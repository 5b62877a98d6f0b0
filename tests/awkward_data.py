"""Generate edge-case rows for every source, within the limits of its schema.

All data here is synthetic, including the passwords and malformed JSON.
"""

import json
import random
from datetime import date, timedelta
from pathlib import Path

from tests.support import day, append_source_rows
from varve.domain.entities import (
    ACCOUNT_CHANGES,
    ACCOUNTS,
    EXTRACTS,
    HASHTAGS,
    INHERITED_HISTORY,
    PROFILES,
    Entity,
)
from varve.operators.versions import OPEN_VALID_TO

LOAD_DAYS = (0, 20, 40, 60, 80)
IDS = (None, -(2**63), -1, 0, 1, 2, 3, 4, 5, 12, 23, 2**63 - 1)
TEXTS = (
    *(
        None,
        "",
        " ",
        "a",
        "A",
        " a ",
        "a\t",
        "\u00a0a",
        "a|",
        "|a",
        "1:a",
        "n/d",
        " n/d ",
        "N/D",
    ),
    *(
        "ż_Ó_ü",
        "e\u0301",
        "12-3🙂٣",
        "￮",
        "🙂",
        "x" * 50 + "  ",
        "🙂" * 51,
        'line\n"two"',
    ),
)
VALUES_BY_TYPE = {
    "bigint": IDS,
    "int": (None, 1, 2, 2024, 2025),
    "string": TEXTS,
    "boolean": (None, True, False, False),
    "float": (None, 0.0, -25.5, 0.1, 1e7),
    "double": (None, 0.0, -0.0, 2.5, 1e21),
    "date": (None, date(2016, 1, 1), date(2026, 6, 30)),
}
VALUES_BY_COLUMN = {
    "status": (None, "active", "active", "active", "Active", "active ", "n/d"),
    "visibility": (None, "public", "public", "public", "Public"),
    "reaction_type": (None, "like", "Like", "n/d", ""),
    "tag_text": (None, "", "a", "a", " a", "b", "🙂", "￮"),
    "advertiser_name": (None, "a", "a", "A", "b"),
    "created_at_time": (None, 1, 2, 3, 99),
    "reacted_at_time": (None, 1, 2, 3, 99),
    "login": TEXTS[1:],
    "author_id": IDS[3:8],
    "reaction_id": (None, *range(-2, 120)),
    "comment_id": (None, *range(-2, 40)),
}
FILE_STEMS = ("b", "B", "_a/b c+ż%:")
MALFORMED_DOCS = (
    "",
    "null",
    "7",
    '"text"',
    '[{"userId": 1}]',
    '{"userId": 1',
    '{"userId": 1}}',
    '{"a": 1} x',
    "{'a': 1}",
)
MISTYPED_VALUES = (None, "n/d", "7", 2, 1.0, 2.5, True, 2**31, [], [1], {}, {"x": None})


def write_edge_case_sources(output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    for entity in EXTRACTS:
        rows = _extract_rows(rng, entity)
        rng.shuffle(rows)
        for part in range(3):
            append_source_rows(output_dir, entity, rows[part::3])
    documents = [
        (
            rng.choice(IDS),
            f"{rng.choice(FILE_STEMS)}_{load_day}.json",
            i,
            _document(rng),
            day(load_day),
        )
        for load_day in range(0, 90, 10)
        for i in range(25)
    ]
    append_source_rows(
        output_dir, PROFILES, [*documents, (1, "only_junk.json", 0, "", day(95))]
    )
    append_source_rows(output_dir, ACCOUNT_CHANGES, _cdc_rows(rng))
    append_source_rows(output_dir, INHERITED_HISTORY, _inherited_history_rows(rng))


def _random_timestamp(rng: random.Random, days: range):
    """Return a timestamp likely to equal, or share an hour with, a load time or another generated timestamp."""
    return day(rng.choice(days)) + timedelta(minutes=rng.choice((0, 0, 1, 2, 3, 45)))


def _cdc_rows(rng: random.Random) -> list[tuple]:
    """Generate CDC rows with duplicates, tied commit timestamps, no-op updates and password-only updates."""
    rows = []
    for i in range(500):
        values = {
            "account_id": rng.choice((*IDS[:7], 1, 1, 1, 77)),
            "first_name": rng.choice((None, "a", "a")),
        }
        values["password"] = rng.choice(("made-up", "made-up", "made-up-too"))
        cdc_metadata = (
            i // 8,
            i // 4 % 2,
            i % 4 + 1,
            _random_timestamp(rng, range(-10, 100, 10)),
        )
        rows += [
            (*(values.get(name) for name in ACCOUNTS.columns), *cdc_metadata)
        ] * rng.choice((0, 1, 1, 2))
    rng.shuffle(rows)
    return rows


def _inherited_history_rows(rng: random.Random) -> list[tuple]:
    def generate_version(row_id):
        key = (
            rng.choice(("posts", "Posts")),
            rng.choice((None, 1, 1, 1, 2)),
            rng.choice((None, None, 1)),
        )
        valid_from = _random_timestamp(rng, range(9)) if rng.random() < 0.95 else None
        valid_to = rng.choice(
            (
                None,
                OPEN_VALID_TO,
                _random_timestamp(rng, range(9)),
                _random_timestamp(rng, range(9)),
            )
        )
        return (
            row_id,
            *key,
            rng.choice((None, "a", "a", "a", "b")),
            valid_from,
            valid_to,
            rng.choice(VALUES_BY_TYPE["boolean"]),
        )

    return [generate_version(row_id) for row_id in range(400)]


def _extract_rows(rng: random.Random, entity: Entity) -> list[tuple]:
    """Generate extracts with duplicate keys, single-column updates, reverts, deletes and reinserts."""

    def sample_value(name):
        if entity is ACCOUNTS and name == "account_id":
            return rng.choice([id_ for id_ in IDS if id_ is None or id_ >= 0])
        return rng.choice(
            VALUES_BY_COLUMN.get(name) or VALUES_BY_TYPE[entity.columns[name]]
        )

    n_records = (
        25 if len(entity.keys) == 1 and entity.keys[0] not in VALUES_BY_COLUMN else 110
    )
    base_records = [
        {name: sample_value(name) for name in entity.columns} for _ in range(n_records)
    ]
    rows = []
    for load_day in LOAD_DAYS:
        for record in base_records:
            for _ in range(rng.choice((0, 0, 1, 1, 1, 2))):
                changed_columns = rng.sample(
                    list(entity.columns), rng.choice((0, 0, 1))
                )
                rows.append(
                    (
                        *(
                            record
                            | {name: sample_value(name) for name in changed_columns}
                        ).values(),
                        day(load_day),
                    )
                )
    if entity is ACCOUNTS:
        names = (
            ("a|b", "c"),
            ("a", "b|c"),
            ("a|b|c", None),
            (None, "a|b|c"),
            (None, "a|b|c"),
        )
        rows += [
            (77, "x", True, *pair, *[None] * 4, "l", "p", None, day(load_day))
            for pair, load_day in zip(names, LOAD_DAYS)
        ]
    if entity is HASHTAGS:
        rows.append((None, "an extract without any key", 1, day(30)))
    return rows


def _document(rng: random.Random) -> str:
    if rng.random() < 0.12:
        return rng.choice(MALFORMED_DOCS)
    flags = (True, False, 1, 0)
    counts = (0, 5, -3, 2**31 - 1)
    scores = (0, 1, 0.25, 0.53, 1e-7)

    def sample_value(spec):
        if rng.random() < 0.12:
            return rng.choice(MISTYPED_VALUES)
        if isinstance(spec, dict):
            return {
                name: sample_value(child_spec)
                for name, child_spec in spec.items()
                if rng.random() < 0.92
            }
        return rng.choice(spec)

    field_specs = {
        "userId": (1, "1", "002", "-1", " 3", "4\n", "+5", "٣", 2**63 - 1, str(2**63)),
        "friendsCount": counts,
        "favouritesCount": counts,
        "listedCount": counts,
        "location": TEXTS,
        "rawDescription": TEXTS,
        "accountMetadata": {
            "accountAge": {
                "createdYear": (
                    2009,
                    2016,
                    "2019",
                    2020,
                    "02023",
                    2026,
                    2027,
                    0,
                    7,
                    10000,
                    -5,
                    "-5",
                    " 2020",
                ),
                "createdMonth": (0, 1, "05", 12, 13, ""),
                "accountAgeCategory": ("long_time_profile", "fresh"),
            },
            "verificationStatus": {
                "isVerified": flags,
                "verificationConfidence": ("weak", "Weak", ""),
            },
        },
        "analyticsFlags": {"potentialBot": flags, "potentialInfluencer": flags},
        "profileAnalysis": {
            "profileCompletenessScore": scores,
            "keywordsExtracted": ([], ["a", "b"], [None]),
        },
        "networkFeatures": {
            "networkType": ("close_circle", "hub"),
            "influenceIndicators": {"influenceScore": scores},
        },
    }
    document = {
        name: sample_value(spec)
        for name, spec in field_specs.items()
        if rng.random() < 0.92
    }
    document["extra"] = rng.choice(
        ({"list": []}, {"list": [{"n": 1}]}, {"list": [{"n": 2.5, "m": [[True]]}]})
    )
    return json.dumps(
        document, indent=rng.choice((None, 2)), ensure_ascii=rng.random() < 0.5
    )
