"""DuckDB reference SQL for the labelled features. Later steps are omitted as they are pseudo-random or fitted."""

from varve.plans.marts_sql import ACCOUNT_MASTER

LABELLED_FEATURES = f"""
SELECT account_id, potential_bot AS label, coalesce(is_group, false)::DOUBLE AS is_group, profile_completeness_score,
       friends_count::DOUBLE AS friends_count, favourites_count::DOUBLE AS favourites_count, influence_score,
       created_year::DOUBLE AS created_year, is_verified::DOUBLE AS is_verified, listed_count::DOUBLE AS listed_count,
       potential_influencer::DOUBLE AS potential_influencer
FROM ({ACCOUNT_MASTER}) WHERE potential_bot IS NOT NULL
"""
