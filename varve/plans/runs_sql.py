"""DuckDB reference queries for the output of the end-to-end pipelines."""

from varve.domain.entities import CALENDAR, EXTRACTS, PROFILES
from varve.domain.sql import VALID_DOCUMENTS, latest_snapshot
from varve.plans.marts_sql import (
    MART_ROW_COUNTS,
    MASTER_ALL,
    build_mart_row_counts_sql,
    over,
)
from varve.plans.quality_sql import RULE_COUNTS
from varve.plans.silver_sql import HISTORIES
from varve.streaming.histories_sql import VERSIONS

_BRONZE = {entity: latest_snapshot(entity) for entity in EXTRACTS} | {
    PROFILES: VALID_DOCUMENTS
}

MEDALLION_ROW_COUNTS = " UNION ALL ".join(
    [
        f"SELECT 'gold' AS layer, mart AS table_name, row_count, NULL::BIGINT AS current_count FROM ({MART_ROW_COUNTS})",
        *(
            f"SELECT 'bronze', '{entity.name}', count(*), NULL FROM {relation}"
            for entity, relation in _BRONZE.items()
        ),
        *(
            f"SELECT 'silver', '{entity.name}', count(*), count(*) FILTER (is_current) FROM ({history_sql})"
            for entity, history_sql in HISTORIES.items()
        ),
    ]
)

_OPEN_VERSIONS = {CALENDAR: latest_snapshot(CALENDAR)} | {
    entity: f"(SELECT * FROM ({history_sql}) WHERE valid_to IS NULL)"
    for entity, history_sql in VERSIONS.items()
}

ACCOUNT_MASTER_ALL = over(_OPEN_VERSIONS, MASTER_ALL)

_HISTORY_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{entity.name}' AS table_name, count(*) AS row_count, count(*) - count(valid_to) AS open_count "
    f"FROM ({history_sql})"
    for entity, history_sql in VERSIONS.items()
)

STREAMED_ROW_COUNTS = f"""
SELECT 'silver' AS layer, table_name, row_count, open_count, coalesce(failed, 0)::BIGINT AS rule_failures
FROM ({_HISTORY_ROW_COUNTS})
LEFT JOIN (SELECT table_name, sum(failed) AS failed FROM ({RULE_COUNTS}) GROUP BY table_name) USING (table_name)
UNION ALL
SELECT 'gold', mart, row_count, NULL, NULL FROM ({build_mart_row_counts_sql(_OPEN_VERSIONS, MASTER_ALL)})
"""
