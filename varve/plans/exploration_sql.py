"""DuckDB SQL equivalents of the profile feed exploration jobs."""

from varve.domain.entities import ACCOUNTS
from varve.domain.sql import VALID_DOCUMENTS, latest_snapshot

MEMBER_TYPES = rf"""
WITH members AS (
    SELECT regexp_replace(node.fullkey[3:], '\[[0-9]+\]', '[]', 'g') AS path,
           CASE node.type WHEN 'OBJECT' THEN 'struct' WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'bigint'
                          WHEN 'NULL' THEN NULL ELSE lower(node.type) END AS kind
    FROM {VALID_DOCUMENTS} documents, LATERAL json_tree(documents.doc) node WHERE node.fullkey <> '$'
),
merged AS (
    SELECT path, CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
                      WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END AS data_type
    FROM members GROUP BY path
)
SELECT * FROM merged member WHERE NOT EXISTS (
    SELECT 1 FROM merged parent WHERE parent.data_type = 'string'
    AND (starts_with(member.path, parent.path || '.') OR starts_with(member.path, parent.path || '[]'))
)
"""

ACCOUNT_MATCHES = f"""
SELECT file_name, doc_no, raw_user_id, account_id
FROM (
    SELECT file_name, doc_no,
           CASE WHEN json_type(doc, '$.userId') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN doc ->> '$.userId' END
               AS raw_user_id,
           CASE WHEN regexp_full_match(raw_user_id, '-?[0-9]+') THEN try_cast(raw_user_id AS BIGINT) END AS spelled
    FROM {VALID_DOCUMENTS}
) LEFT JOIN {latest_snapshot(ACCOUNTS)} ON account_id = spelled
"""
