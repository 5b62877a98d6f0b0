"""Numeric features and label for the bot detection models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCOUNT_ID = "account_id"
LABEL = "label"
# In an oversampled training set, 0 marks the original row and higher values mark synthetic rows derived from it.
COPY_NO = "copy_no"
ROW_KEY_COLUMNS = (ACCOUNT_ID, COPY_NO)
FEATURES = (
    "is_group",
    "profile_completeness_score",
    "friends_count",
    "favourites_count",
    "influence_score",
    "created_year",
    "is_verified",
    "listed_count",
    "potential_influencer",
)
SEED = 42


def select_features(master_df: DataFrame) -> DataFrame:
    """Select each account's ID, nullable label and features, casting the features to double."""
    return master_df.fillna({"is_group": False}).select(
        ACCOUNT_ID,
        F.col("potential_bot").alias(LABEL),
        *(F.col(name).cast("double") for name in FEATURES)
    )


def select_labelled_features(master_df: DataFrame) -> DataFrame:
    """Return the output of `select_features` for accounts with a non-null label."""
    return select_features(master_df).filter(F.col(LABEL).isNotNull())


def count_labels(df: DataFrame) -> dict[int, int]:
    """Return the row count for each label present in the data."""
    return dict(df.groupBy(LABEL).count().collect())
