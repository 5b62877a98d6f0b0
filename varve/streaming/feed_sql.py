"""DuckDB SQL for the expected contents of the ingested profile feed."""

from varve.domain.sql import FLAT_PROFILES, NESTED_PROFILES, VALID_DOCUMENTS

NESTED_DOCUMENTS = (
    f"SELECT * EXCLUDE (created_year, created_month) FROM {NESTED_PROFILES}"
)
FLAT_DOCUMENTS = f"SELECT * FROM {FLAT_PROFILES}"

FILE_AUDIT = f"""
SELECT ingest_time, file_name, documents, documents - coalesce(readable, 0) AS unreadable,
       coalesce(readable - with_user, 0) AS without_user
FROM (SELECT ingest_time, file_name, count(*) AS documents FROM account_details GROUP BY ALL)
LEFT JOIN (
    SELECT ingest_time, file_name, count(*) AS readable, count(user_id) AS with_user
    FROM {VALID_DOCUMENTS} GROUP BY ALL
) USING (ingest_time, file_name)
"""
