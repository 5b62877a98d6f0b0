"""DuckDB SQL for the reactions change feed."""

from varve.domain.entities import REACTIONS
from varve.domain.sql import deduplicated_extracts, numbered_loads

_COLUMNS_SQL = ", ".join(REACTIONS.columns)

REACTION_CHANGES = f"""
WITH numbered AS (SELECT * FROM {deduplicated_extracts(REACTIONS)} JOIN {numbered_loads(REACTIONS)} USING (ingest_time)),
later AS (SELECT {_COLUMNS_SQL}, load_no AS commit_version, ingest_time AS commit_timestamp FROM numbered),
earlier AS (SELECT {_COLUMNS_SQL}, load_no + 1, next_load FROM numbered WHERE next_load IS NOT NULL),
images AS (
    SELECT *, ['insert', 'update_postimage'] AS kinds FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
    UNION ALL
    SELECT *, ['delete', 'update_preimage'] FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)
)
SELECT {_COLUMNS_SQL}, kinds[count(*) OVER (PARTITION BY reaction_id, commit_version)] AS change_type,
       commit_version, commit_timestamp
FROM images
"""
