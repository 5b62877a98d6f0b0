"""DuckDB reference SQL for the marts. Each query reads current snapshots from `current_<table>` CTEs."""

from varve.domain.entities import EXTRACTS, FOLLOWS, PROFILES, Entity
from varve.domain.sql import (
    FLAT_PROFILES,
    deduplicated_extracts,
    last_documents,
    latest_per_key,
    latest_snapshot,
)

LATEST_ROWS = {entity: latest_snapshot(entity) for entity in EXTRACTS} | {
    FOLLOWS: latest_per_key(deduplicated_extracts(FOLLOWS), FOLLOWS.keys),
    PROFILES: latest_per_key(last_documents(FLAT_PROFILES), PROFILES.keys),
}


def over(snapshots: dict[Entity, str], query: str) -> str:
    """Wrap `query` with a CTE for each `current_<table>` it references."""
    sql_by_name = {f"current_{entity.name}": sql for entity, sql in snapshots.items()}
    ctes = (f"{name} AS {sql}" for name, sql in sql_by_name.items() if name in query)
    return f"WITH {', '.join(ctes)} SELECT * FROM ({query})"


def _build_popularity_sql(reactions: str, comments: str, hashtags: str) -> str:
    return f"""
    SELECT * EXCLUDE (r, c, h), {reactions} AS num_reacts, {comments} AS num_comments, {hashtags} AS num_hashtags
    FROM (
        SELECT day.year, day.month, post.post_id, author_id, visibility, language_code, reaction_type,
               coalesce(reactions, 0) AS r,
               (SELECT count(*) FROM current_post_comments other WHERE other.post_id = post.post_id) AS c,
               (SELECT count(*) FROM current_post_hashtag other WHERE other.post_id = post.post_id) AS h
        FROM current_posts post
        LEFT JOIN (SELECT post_id, reaction_type, count(*) AS reactions FROM current_reactions GROUP BY ALL)
            USING (post_id)
        LEFT JOIN current_time_dim AS day ON time_id = created_at_time
        WHERE NOT is_deleted
    )
    """


EDGES = """
SELECT year, followed_account_id, follower_account_id
FROM current_follow_relationship JOIN current_time_dim ON time_id = followed_at_time_id
WHERE status = 'active'
"""

TOP_ACCOUNTS_BY_YEAR = f"""
SELECT DISTINCT ON (year) year, followed_account_id AS "user", count(*) AS number_of_followers
FROM ({EDGES}) GROUP BY year, followed_account_id
ORDER BY year, number_of_followers DESC, followed_account_id
"""

SPEND = """
SELECT year || '-' || quarter AS year_quart, advertiser_name,
       coalesce(sum(price_usd::DOUBLE), 0) AS usd_price, usd_price * 0.9 AS eur_price
FROM current_advertisers
LEFT JOIN current_advertisements USING (advertiser_id)
LEFT JOIN current_time_dim ON time_id = created_at_time
GROUP BY year_quart, advertiser_name
"""

POPULARITY = _build_popularity_sql("r", "c", "h")

TOP_HASHTAGS = """
SELECT account_id, tag_text, count(*) AS uses
FROM current_post_hashtag
JOIN current_hashtags USING (hashtag_id)
JOIN current_posts USING (post_id)
JOIN current_account_user ON account_id = author_id
GROUP BY account_id, tag_text
QUALIFY dense_rank() OVER (PARTITION BY account_id ORDER BY uses DESC) <= 3
"""

TOP_HASHTAG_LISTS = f"""
SELECT account_id, string_agg(tag_text, ', ' ORDER BY uses DESC, tag_text) AS hashtags
FROM ({TOP_HASHTAGS}) GROUP BY account_id
"""

MASTER = """
SELECT account_id, account_name, is_group, account_age_category, profile_completeness_score, friends_count,
       favourites_count, influence_score, account_creation_year_month, created_year, is_verified, listed_count,
       verification_confidence, potential_influencer, potential_bot
FROM current_account_user JOIN current_account_details ON user_id = account_id
"""

MASTER_ALL = """
SELECT account_id, account_name, is_group, account_age_category, profile_completeness_score, friends_count,
       is_verified, verification_confidence, potential_influencer, potential_bot
FROM current_account_user LEFT JOIN current_account_details ON user_id = account_id
"""


def build_mart_row_counts_sql(snapshots: dict[Entity, str], master_sql: str) -> str:
    """Build a query that returns the row count of each of the five gold tables."""
    mart_queries = {
        "top_account_growth_per_year": TOP_ACCOUNTS_BY_YEAR,
        "advertiser_quarterly_spend": SPEND,
        "post_popularity_score": POPULARITY,
        "user_top_hashtags": TOP_HASHTAG_LISTS,
        "account_master_view": master_sql,
    }
    count_queries = (
        f"SELECT '{name}' AS mart, count(*) AS row_count FROM ({sql})"
        for name, sql in mart_queries.items()
    )
    return over(snapshots, " UNION ALL ".join(count_queries))


FOLLOW_EDGES = over(LATEST_ROWS, EDGES)
TOP_ACCOUNT_GROWTH = over(LATEST_ROWS, TOP_ACCOUNTS_BY_YEAR)
CUMULATIVE_FOLLOWERS = f"""
SELECT DISTINCT year, followed_account_id,
       count(*) OVER (PARTITION BY followed_account_id ORDER BY year NULLS FIRST) AS running_followers
FROM ({FOLLOW_EDGES})
"""
ADVERTISER_SPEND = over(LATEST_ROWS, SPEND)
POST_POPULARITY = over(LATEST_ROWS, POPULARITY)
POST_POPULARITY_PRODUCT = over(
    LATEST_ROWS,
    _build_popularity_sql(
        "r * greatest(c, 1) * greatest(h, 1)",
        "greatest(r, 1) * c * greatest(h, 1)",
        "greatest(r, 1) * greatest(c, 1) * h",
    ),
)
# Computes the same scores by materializing the join fan-out, which is only feasible for small tables.
POST_POPULARITY_OVER_JOINED_ROWS = over(
    LATEST_ROWS,
    """
    SELECT year, month, post_id, author_id, visibility, language_code, reaction_type,
           count(reaction_id) AS num_reacts, count(comment_id) AS num_comments, count(hashtag_id) AS num_hashtags
    FROM (SELECT * FROM current_posts LEFT JOIN current_time_dim ON time_id = created_at_time WHERE NOT is_deleted)
    LEFT JOIN current_reactions USING (post_id)
    LEFT JOIN current_post_comments USING (post_id)
    LEFT JOIN current_post_hashtag USING (post_id)
    GROUP BY ALL
    """,
)
USER_TOP_HASHTAGS = over(LATEST_ROWS, TOP_HASHTAG_LISTS)
ACCOUNT_MASTER = over(LATEST_ROWS, MASTER)
MART_ROW_COUNTS = build_mart_row_counts_sql(LATEST_ROWS, MASTER)
