"""DuckDB reference SQL for notifications. Joins each account to every eligible post without pruning candidates."""

from varve.plans.marts_sql import TOP_HASHTAGS, LATEST_ROWS, over

LATEST_TOP_HASHTAG_POSTS = over(
    LATEST_ROWS,
    f"""
    SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY date DESC, post_id DESC)::INT AS position,
           post_id, date AS post_date, min(tag_text) AS tag_text
    FROM ({TOP_HASHTAGS})
    JOIN current_hashtags USING (tag_text)
    JOIN current_post_hashtag USING (hashtag_id)
    JOIN current_posts USING (post_id)
    JOIN current_time_dim ON time_id = created_at_time
    WHERE author_id <> account_id AND NOT is_deleted AND visibility = 'public' AND date IS NOT NULL
    GROUP BY account_id, post_id, date
    QUALIFY position <= 10
    """,
)
