"""DuckDB SQL that computes the final values of the running counts directly from the full input."""

from varve.domain.entities import CALENDAR, FOLLOWS, REACTIONS
from varve.domain.sql import deduplicated_extracts, latest_per_key, latest_snapshot

_REACTION_RULES = {
    "reacted_at_time_not_null": "reacted_at_time IS NOT NULL",
    "account_id_not_null": "account_id IS NOT NULL",
    "account_id_positive": "account_id > 0",
    "post_id_not_null": "post_id IS NOT NULL",
    "post_id_positive": "post_id > 0",
}

REACTION_RULE_OUTCOMES = " UNION ALL ".join(
    f"SELECT ingest_time, '{name}' AS rule, count(*) FILTER ({predicate}) AS passed, count(*) - passed AS failed "
    "FROM reactions GROUP BY ingest_time"
    for name, predicate in _REACTION_RULES.items()
)

POST_REACTION_COUNTS = f"""
SELECT post_id, reaction_type, count(*) AS num_reacts FROM {latest_snapshot(REACTIONS)} WHERE post_id IS NOT NULL GROUP BY ALL
"""

FOLLOWER_COUNTS = f"""
SELECT year, followed_account_id, count(*) AS number_of_followers
FROM {latest_per_key(deduplicated_extracts(FOLLOWS), FOLLOWS.keys)} JOIN {latest_snapshot(CALENDAR)} ON time_id = followed_at_time_id
WHERE status = 'active' GROUP BY ALL
"""
