"""DuckDB reference SQL for the data quality jobs."""

from varve.domain.entities import ACCOUNTS, ADVERTISEMENTS, Entity
from varve.domain.expectations import RULES
from varve.domain.sql import cleaned_accounts, latest_snapshot
from varve.operators.rules import Rule
from varve.plans.quality import FOREIGN_KEYS


def _build_rule_count_sql(entity: Entity, rule: Rule) -> str:
    row_filter = (
        "account_id IS NOT NULL"
        if entity is ACCOUNTS and rule.action == "fail"
        else "true"
    )
    return f"""
    SELECT '{entity.name}' AS table_name, '{rule.column}' AS column_name, '{rule.check}' AS rule,
           '{rule.action}' AS action, count(*) FILTER ({rule.predicate}) AS passed, count(*) - passed AS failed
    FROM {entity.name} WHERE {row_filter}
    """


RULE_COUNTS = " UNION ALL ".join(
    _build_rule_count_sql(entity, rule)
    for entity, rules in RULES.items()
    for rule in rules
)

FLAGGED_ADVERTISEMENTS = """
SELECT advertisement_id, advertiser_id, price_usd, end_at, ingest_time,
       nullif(concat_ws(',',
           CASE WHEN advertiser_id IS NULL THEN 'advertiser_id_not_null' END,
           CASE WHEN advertisement_id IS NULL THEN 'advertisement_id_not_null' END,
           CASE WHEN coalesce(price_usd, 0) <= 0 THEN 'price_usd_positive' END,
           CASE WHEN coalesce(advertisement_id, 0) <= 0 THEN 'advertisement_id_positive' END,
           CASE WHEN end_at IS NULL THEN 'end_at_not_null' END), '') AS broken_rules
FROM advertisements
"""

CLEANED_ACCOUNTS = (
    f"SELECT * FROM {cleaned_accounts('account_user')} WHERE account_id IS NOT NULL"
)

MEDIA_KEY_CHECK = """
SELECT *, media_id IS NOT NULL AND post_id IS NOT NULL AS key_complete
FROM post_media WHERE coalesce(media_id, post_id) IS NOT NULL
"""

ORPHANS = " UNION ALL ".join(f"""
    SELECT '{child.name}' AS table_name, '{column}' AS column_name, {column} AS missing_id, count(*) AS orphan_rows
    FROM {latest_snapshot(child)}
    WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {parent.keys[0]} FROM {latest_snapshot(parent)})
    GROUP BY {column}
    """ for child, column, parent in FOREIGN_KEYS)

CONFORMED_ADVERTISEMENTS = f"""
SELECT * EXCLUDE (ingest_time),
       nullif(concat_ws(',',
           CASE WHEN length(rtrim(ad_name, ' ')) > 50 THEN 'ad_name' END,
           CASE WHEN length(rtrim(ad_title, ' ')) > 100 THEN 'ad_title' END,
           CASE WHEN length(rtrim(landing_url, ' ')) > 150 THEN 'landing_url' END,
           CASE WHEN length(rtrim(status, ' ')) > 50 THEN 'status' END), '') AS too_long
FROM {latest_snapshot(ADVERTISEMENTS)}
"""
