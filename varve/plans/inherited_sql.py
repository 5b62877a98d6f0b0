"""DuckDB reference SQL for the inherited history repair."""

CLASSIFIED_VERSIONS = """
WITH stated AS (
    SELECT *, coalesce(valid_to, TIMESTAMPTZ '9999-12-31 23:59:59+00') AS stated_end,
           CASE WHEN key_1 IS NULL OR valid_from IS NULL THEN 'unplaced' WHEN stated_end <= valid_from THEN 'empty' END
               AS fault
    FROM inherited_history
), last_written AS (
    SELECT * FROM stated WHERE fault IS NULL
    QUALIFY version_id = max(version_id) OVER (PARTITION BY table_name, key_1, key_2, valid_from)
), cut AS (
    SELECT *, least(stated_end, lead(valid_from) OVER (PARTITION BY table_name, key_1, key_2 ORDER BY valid_from))
                  AS cut_end
    FROM last_written
), marked AS (
    SELECT *, (lag(cut_end) OVER timeline = valid_from AND lag(sha_key) OVER timeline = sha_key) IS TRUE AS merged
    FROM cut WINDOW timeline AS (PARTITION BY table_name, key_1, key_2 ORDER BY valid_from)
), chained AS (
    SELECT *, count_if(NOT merged) OVER (PARTITION BY table_name, key_1, key_2 ORDER BY valid_from) AS chain FROM marked
), ended AS (
    SELECT version_id, if(merged, 'merged', 'kept') AS outcome,
           if(merged, NULL, max(cut_end) OVER (PARTITION BY table_name, key_1, key_2, chain)) AS chain_end
    FROM chained
)
SELECT version_id, table_name, key_1, key_2, sha_key, valid_from, chain_end AS valid_to,
       chain_end = TIMESTAMPTZ '9999-12-31 23:59:59+00' AS is_current, coalesce(fault, outcome, 'superseded') AS verdict
FROM stated LEFT JOIN ended USING (version_id)
"""
