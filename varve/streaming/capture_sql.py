"""DuckDB SQL for the CDC account history and its reconciliation with the extracts."""

from varve.domain.entities import ACCOUNTS
from varve.domain.sql import deduplicated_extracts

_VALUE_COLUMNS_SQL = ", ".join(ACCOUNTS.values)
_NON_SECRET_COLUMNS = [name for name in ACCOUNTS.values if name not in ACCOUNTS.secrets]

CAPTURED_ACCOUNT_VERSIONS = f"""
WITH origin AS (SELECT min(ingest_time) FROM account_user), states AS (
    SELECT account_id, {_VALUE_COLUMNS_SQL}, ingest_time AS valid_from, true AS present
    FROM {deduplicated_extracts(ACCOUNTS)} WHERE ingest_time = (FROM origin)
    UNION ALL
    (SELECT account_id, {_VALUE_COLUMNS_SQL}, commit_time, operation <> 1
     FROM account_user_changes WHERE commit_time > (FROM origin) AND account_id IS NOT NULL AND operation IN (1, 2, 4)
     QUALIFY row_number() OVER (
         PARTITION BY account_id, commit_time ORDER BY log_position DESC, sequence_no DESC, operation DESC) = 1)
), turns AS (
    SELECT * FROM states QUALIFY struct_pack(present, {_VALUE_COLUMNS_SQL})
        IS DISTINCT FROM lag(struct_pack(present, {_VALUE_COLUMNS_SQL})) OVER (PARTITION BY account_id ORDER BY valid_from)
), periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY account_id ORDER BY valid_from) AS ended FROM turns
)
SELECT account_id, {", ".join(_NON_SECRET_COLUMNS)}, valid_from,
       coalesce(ended, TIMESTAMPTZ '9999-12-31 23:59:59+00') AS valid_to, ended IS NULL AS is_current
FROM periods WHERE present
"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(seen.{name} IS DISTINCT FROM logged.{name}, '{name}', NULL)"
    for name in _NON_SECRET_COLUMNS
)

LOST_CHANGES = f"""
WITH logged AS (
    SELECT * FROM ({CAPTURED_ACCOUNT_VERSIONS})
    JOIN (SELECT DISTINCT ingest_time FROM account_user) ON valid_from <= ingest_time AND ingest_time < valid_to
)
SELECT ingest_time, account_id,
       CASE WHEN logged.account_id IS NULL THEN 'missed_insert' WHEN seen.account_id IS NULL THEN 'missed_delete'
            ELSE 'missed_update' END AS finding,
       if(finding = 'missed_update', concat_ws(',', {_CHANGED_COLUMN_EXPRS}), NULL) AS changed_columns
FROM {deduplicated_extracts(ACCOUNTS)} seen FULL JOIN logged USING (ingest_time, account_id)
WHERE changed_columns IS DISTINCT FROM ''
"""
