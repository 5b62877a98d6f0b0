"""DuckDB SQL equivalents of the bronze jobs."""

from varve.domain.entities import ACCOUNTS, EXTRACTS, Entity
from varve.domain.sql import latest_snapshot


def _build_load_audit_sql(entity: Entity) -> str:
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in entity.keys)
    distinct_keys = (
        f"count(DISTINCT [{', '.join(entity.keys)}]) FILTER ({keys_not_null})"
    )
    return f"""
    SELECT '{entity.name}' AS table_name, ingest_time, count(*) AS rows_read,
           count(*) FILTER (NOT ({keys_not_null})) AS null_key_rows,
           count(*) FILTER ({keys_not_null}) - {distinct_keys} AS repeated_rows, {distinct_keys} AS rows_written
    FROM {entity.name} GROUP BY ingest_time
    """


LOAD_AUDIT = " UNION ALL ".join(map(_build_load_audit_sql, EXTRACTS))

PLAIN_ACCOUNT_HASH = f"sha256(concat_ws('|', {', '.join(ACCOUNTS.values)}))"

HASHED_ACCOUNTS = f"SELECT * EXCLUDE (password), {PLAIN_ACCOUNT_HASH} AS sha_key FROM {latest_snapshot(ACCOUNTS)}"
