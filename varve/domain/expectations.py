"""Per-table data quality rules, evaluated on raw rows. The default action is to warn."""

from varve.domain import entities
from varve.domain.entities import Entity
from varve.operators.rules import Rule, non_negative, not_null, positive


def _id_rules(*columns: str) -> list[Rule]:
    return [rule(column) for column in columns for rule in (not_null, positive)]


RULES: dict[Entity, list[Rule]] = {
    entities.ACCOUNTS: [
        not_null("is_group"),
        not_null("account_id", "drop"),
        non_negative("account_id", "fail"),
        not_null("login", "fail"),
    ],
    entities.FOLLOWS: [
        Rule(
            "follower_account_id",
            "not_self",
            "follower_account_id <> followed_account_id",
        ),
        not_null("followed_at_time_id"),
    ],
    entities.ADVERTISERS: [
        not_null("advertiser_id"),
        not_null("billing_account_code"),
        not_null("billing_status"),
    ],
    entities.ADVERTISEMENTS: [
        not_null("advertiser_id"),
        not_null("advertisement_id"),
        positive("price_usd"),
        positive("advertisement_id"),
        not_null("end_at"),
    ],
    entities.POSTS: [
        *_id_rules("post_id"),
        not_null("author_id", "fail"),
        not_null("created_at_time"),
    ],
    entities.POST_MEDIA: [
        not_null("media_storage"),
        not_null("post_id"),
        not_null("media_type"),
    ],
    entities.HASHTAGS: [*_id_rules("hashtag_id"), not_null("first_use_time")],
    entities.POST_HASHTAGS: _id_rules("post_id", "hashtag_id"),
    entities.COMMENTS: _id_rules("comment_id", "author_account_id", "post_id"),
    entities.REACTIONS: [
        not_null("reacted_at_time"),
        *_id_rules("account_id", "post_id"),
    ],
}
