"""DuckDB reference SQL for the reports, using their default arguments."""

from varve.domain.entities import EXTRACTS
from varve.domain.sql import FLAT_PROFILES, latest_snapshot
from varve.plans.audits_sql import AS_OF_TIME
from varve.plans.marts_sql import (
    ACCOUNT_MASTER,
    ADVERTISER_SPEND,
    TOP_HASHTAGS,
    MASTER,
    LATEST_ROWS,
    SPEND,
    over,
)

CATEGORY_DISTRIBUTION = f"WITH master AS ({ACCOUNT_MASTER}) " + " UNION ALL ".join(
    f"SELECT '{name}' AS dimension, {name}::VARCHAR AS value, count(*) AS accounts FROM master GROUP BY {name}"
    for name in (
        "verification_confidence",
        "is_group",
        "account_age_category",
        "potential_bot",
    )
)

TOP_FRIENDS = f"""
SELECT (row_number() OVER (ORDER BY sum(friends_count) DESC NULLS LAST, user_id))::INT AS "position", user_id,
       sum(friends_count)::BIGINT AS total_friends
FROM {FLAT_PROFILES} WHERE user_id IS NOT NULL GROUP BY user_id QUALIFY "position" <= 10
"""

CREATION_YEARS = f"""
SELECT DISTINCT account_creation_year_month[:4] AS creation_year,
       CASE WHEN creation_year BETWEEN '2016' AND '2019' THEN 'Long-term' END AS label
FROM {FLAT_PROFILES} ORDER BY creation_year DESC NULLS LAST
"""

_EARLIER_SPEND = over(
    {entity: latest_snapshot(entity, AS_OF_TIME) for entity in EXTRACTS}, SPEND
)

SPEND_RESTATEMENT = f"""
SELECT coalesce(earlier.year_quart, later.year_quart) AS year_quart,
       coalesce(earlier.advertiser_name, later.advertiser_name) AS advertiser_name,
       earlier.usd_price AS usd_then, later.usd_price AS usd_now
FROM ({_EARLIER_SPEND}) earlier FULL JOIN ({ADVERTISER_SPEND}) later
    ON earlier.year_quart IS NOT DISTINCT FROM later.year_quart
    AND earlier.advertiser_name IS NOT DISTINCT FROM later.advertiser_name
"""

FIRST_DAY_ENGAGEMENT = over(
    LATEST_ROWS,
    """
    SELECT *, (dense_rank() OVER (
        PARTITION BY created_at_time ORDER BY first_day_reactions + first_day_comments DESC))::INT AS day_rank
    FROM (
        SELECT post_id, created_at_time,
               (SELECT count(*) FROM current_reactions other
                WHERE other.post_id = post.post_id AND reacted_at_time = post.created_at_time) AS first_day_reactions,
               (SELECT count(*) FROM current_post_comments other
                WHERE other.post_id = post.post_id AND created_at_time = post.created_at_time) AS first_day_comments
        FROM current_posts post WHERE NOT is_deleted AND created_at_time IS NOT NULL
    )
    """,
)

HASHTAG_AUDIENCES = f"""
SELECT tag_text, count(*) AS accounts, sum(uses)::BIGINT AS uses
FROM ({over(LATEST_ROWS, TOP_HASHTAGS)}) WHERE tag_text IS NOT NULL GROUP BY tag_text
"""

BOT_EXPOSURE = over(
    LATEST_ROWS,
    f"""
    SELECT advertiser_id, count(reaction_id) AS reactions,
           count(reaction_id) FILTER (potential_bot = 1) AS bot_reactions,
           count(reaction_id) FILTER (potential_bot IS NULL) AS unknown_reactions,
           bot_reactions / nullif(count(reaction_id), 0) AS bot_share
    FROM current_advertisers
    LEFT JOIN current_advertisements USING (advertiser_id)
    LEFT JOIN (SELECT * FROM current_posts WHERE NOT is_deleted) USING (advertisement_id)
    LEFT JOIN current_reactions USING (post_id)
    LEFT JOIN ({MASTER}) USING (account_id)
    GROUP BY advertiser_id
    """,
)
