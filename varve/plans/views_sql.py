"""DuckDB reference query that traces each account across the layers, computed from the sources."""

from varve.domain.entities import ACCOUNTS, POSTS
from varve.domain.sql import VALID_DOCUMENTS, latest_snapshot
from varve.plans.marts_sql import ACCOUNT_MASTER, POST_POPULARITY, USER_TOP_HASHTAGS
from varve.plans.silver_sql import ACCOUNT_HISTORY

TRACED_ACCOUNTS = f"""
WITH accounts AS (SELECT account_id AS id, count(*) AS versions FROM ({ACCOUNT_HISTORY}) GROUP BY ALL),
readable AS (SELECT user_id AS id, count(*) AS documents FROM {VALID_DOCUMENTS} GROUP BY ALL),
authored AS (SELECT author_id AS id, count(*) AS current_posts FROM {latest_snapshot(POSTS)} GROUP BY ALL),
reacted AS (SELECT author_id AS id, sum(num_reacts)::BIGINT AS num_reacts FROM ({POST_POPULARITY}) GROUP BY ALL)
SELECT id AS account_id, versions, id IN (SELECT account_id FROM {latest_snapshot(ACCOUNTS)}) AS in_bronze,
       id IN (SELECT account_id FROM ({ACCOUNT_MASTER})) AS in_master, coalesce(documents, 0) AS documents,
       coalesce(current_posts, 0) AS current_posts, coalesce(num_reacts, 0) AS num_reacts, hashtags
FROM accounts LEFT JOIN readable USING (id) LEFT JOIN authored USING (id) LEFT JOIN reacted USING (id)
LEFT JOIN ({USER_TOP_HASHTAGS}) tags ON tags.account_id = id
"""
