"""DuckDB SQL equivalents of the audit jobs with their default arguments."""

from varve.domain.entities import ACCOUNTS, POSTS, REACTIONS
from varve.domain.sql import (
    deduplicated_extracts,
    latest_per_key,
    latest_snapshot,
    numbered_loads,
)
from varve.plans.bronze_sql import PLAIN_ACCOUNT_HASH
from varve.plans.silver_sql import (
    ACCOUNT_HISTORY,
    DETAILS_HISTORY,
    FOLLOW_HISTORY,
    POST_HISTORY,
)

AS_OF_TIME = "2026-02-15 00:00:00+00"

LATEST_REACTIONS = (
    f"SELECT * FROM {latest_per_key(deduplicated_extracts(REACTIONS), REACTIONS.keys)}"
)

POST_CHANGES = f"""
WITH later AS (SELECT * EXCLUDE (ingest_time) FROM {latest_snapshot(POSTS)}),
earlier AS (
    SELECT * EXCLUDE (ingest_time) FROM {deduplicated_extracts(POSTS)}
    WHERE ingest_time = (SELECT DISTINCT ingest_time FROM posts ORDER BY ingest_time DESC LIMIT 1 OFFSET 1)
)
SELECT *, CASE WHEN post_id IN (SELECT post_id FROM earlier) THEN 'UPDATE' ELSE 'INSERT' END AS action
FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT *, 'DELETE' FROM earlier WHERE post_id NOT IN (SELECT post_id FROM later)
"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN earlier.{name} IS DISTINCT FROM later.{name} THEN '{name}' END"
    for name in ACCOUNTS.values
)

MISSED_CHANGES = f"""
WITH hashed AS (
    SELECT *, {PLAIN_ACCOUNT_HASH} AS plain_hash
    FROM {deduplicated_extracts(ACCOUNTS)} JOIN {numbered_loads(ACCOUNTS)} USING (ingest_time)
)
SELECT account_id, later.ingest_time, plain_hash, concat_ws(',', {_CHANGED_COLUMN_EXPRS}) AS changed_columns
FROM hashed earlier JOIN hashed later USING (account_id, plain_hash)
WHERE later.load_no = earlier.load_no + 1 AND changed_columns <> ''
"""

COLUMN_CHANGES = f"""
WITH numbered AS (SELECT * FROM {deduplicated_extracts(ACCOUNTS)} JOIN {numbered_loads(ACCOUNTS)} USING (ingest_time)),
changes AS (
    SELECT account_id, later.ingest_time, unnest([{_CHANGED_COLUMN_EXPRS}]) AS column_name
    FROM numbered earlier JOIN numbered later USING (account_id) WHERE later.load_no = earlier.load_no + 1
)
SELECT ingest_time, column_name, count(*) AS accounts, count(*) FILTER (together = 1) AS sole_change
FROM (SELECT *, count(column_name) OVER (PARTITION BY account_id, ingest_time) AS together FROM changes)
WHERE column_name IS NOT NULL GROUP BY ingest_time, column_name
"""

CURRENT_FOLLOWS = f"SELECT * EXCLUDE (sha_key, valid_to, is_current) FROM ({FOLLOW_HISTORY}) WHERE is_current"

POSTS_AS_OF = f"""
SELECT * EXCLUDE (sha_key, is_current) FROM ({POST_HISTORY})
WHERE valid_from <= TIMESTAMPTZ '{AS_OF_TIME}' AND TIMESTAMPTZ '{AS_OF_TIME}' < valid_to
"""

DELETED_ACCOUNTS = f"""
SELECT account_id, account_name, min(ingest_time) OVER account AS first_seen, next_load AS deleted_at
FROM {deduplicated_extracts(ACCOUNTS)} JOIN {numbered_loads(ACCOUNTS)} USING (ingest_time)
WINDOW account AS (PARTITION BY account_id)
QUALIFY ingest_time = max(ingest_time) OVER account AND next_load IS NOT NULL
"""

FIRST_ACCOUNT_VERSIONS = f"""
SELECT account_id, account_name, is_group, display_name, valid_from, valid_to, is_current
FROM ({ACCOUNT_HISTORY}) QUALIFY account_id = min(account_id) OVER ()
"""

ACCOUNT_TIMELINE = f"""
SELECT account_id, account_name, is_group, friends_count, is_verified, potential_bot,
       greatest(account.valid_from, details.valid_from) AS valid_from,
       least(account.valid_to, details.valid_to) AS valid_to, account.is_current AND details.is_current AS is_current
FROM ({ACCOUNT_HISTORY}) account JOIN ({DETAILS_HISTORY}) details
    ON user_id = account_id AND account.valid_from < details.valid_to AND details.valid_from < account.valid_to
"""
