"""Account history built from the database's change data capture (CDC) log, with the commit time of every change."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.columns import (
    INGEST_TIME,
    IS_CURRENT,
    LOG_POSITION,
    SEQUENCE_NO,
    SHA_KEY,
    VALID_TO,
)
from varve.domain.entities import ACCOUNT_CHANGES, ACCOUNTS
from varve.domain.staging import deduplicate_per_load
from varve.functions.dates import timestamp_literal
from varve.functions.hashing import exact_hash
from varve.functions.text import concat_matching_names
from varve.operators.changes import DELETE, INSERT, POSTIMAGE
from varve.operators.loads import get_load_time_range
from varve.operators.temporal import as_of_each_load
from varve.operators.versions import OPEN_VALID_TO
from varve.sources.database import CAPTURE_OPERATIONS
from varve.sources.lake import Lake
from varve.streaming.change_history import ChangeHistory, TrackingConfig

OPERATION = "operation"
COMMIT_TIME = "commit_time"
OPERATION_CODES = {
    change_type: code for code, change_type in CAPTURE_OPERATIONS.items()
}

NON_SECRET_COLUMNS = [name for name in ACCOUNTS.values if name not in ACCOUNTS.secrets]

CDC_TRACKING = TrackingConfig(
    ACCOUNTS.keys,
    tracked=(SHA_KEY,),
    sequence=COMMIT_TIME,
    order=(LOG_POSITION, SEQUENCE_NO, OPERATION),
    deletes=f"{OPERATION} = {OPERATION_CODES[DELETE]}",
    omitted=(LOG_POSITION, SEQUENCE_NO, OPERATION),
    continuous=True,
)


def _hash_and_drop_secrets(changes_df: DataFrame) -> DataFrame:
    """Add a row hash and drop the password, so that password changes are detected without storing the password."""
    row_hash = exact_hash([changes_df.schema[name] for name in ACCOUNTS.values])
    return changes_df.withColumn(SHA_KEY, row_hash).drop(*ACCOUNTS.secrets)


def sync_cdc_history(lake: Lake) -> DataFrame:
    """Bootstrap the history from the oldest extract if needed, merge subsequent changes, and return all versions."""
    cdc_df = lake.source_stream(ACCOUNT_CHANGES)
    changes_df = _hash_and_drop_secrets(
        cdc_df.filter(
            F.col(OPERATION).isin(
                [OPERATION_CODES[op] for op in (DELETE, INSERT, POSTIMAGE)]
            )
        )
    )
    history = ChangeHistory(lake, ACCOUNT_CHANGES.name, changes_df, CDC_TRACKING)
    initial_load = history.versions.progress.get("origin")
    if initial_load is None:
        extracts_df = lake.source(ACCOUNTS)
        initial_load, _ = get_load_time_range(extracts_df)
        if initial_load is None:
            return history.versions.read()
        snapshot_df = deduplicate_per_load(
            ACCOUNTS,
            extracts_df.filter(F.col(INGEST_TIME) == timestamp_literal(initial_load)),
        )
        insert_metadata = {
            LOG_POSITION: F.lit(0),
            SEQUENCE_NO: F.lit(0),
            OPERATION: F.lit(OPERATION_CODES[INSERT]),
        }
        initial_inserts_df = snapshot_df.withColumns(insert_metadata).withColumnRenamed(
            INGEST_TIME, COMMIT_TIME
        )
        history.apply(_hash_and_drop_secrets(initial_inserts_df), origin=initial_load)
    return history.consume(
        changes_df.filter(F.col(COMMIT_TIME) > timestamp_literal(initial_load))
    )


def capture_account_history(
    spark: SparkSession,
    source_dir: str,
    lake_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Build the account history from an initial extract and the CDC log, including changes that later extracts would miss."""
    versions_df = sync_cdc_history(Lake(spark, source_dir, lake_dir, files_per_batch))
    validity_columns = {
        VALID_TO: F.coalesce(VALID_TO, timestamp_literal(OPEN_VALID_TO)),
        IS_CURRENT: F.col(VALID_TO).isNull(),
    }
    return versions_df.drop(SHA_KEY).withColumns(validity_columns)


def capture_extract_reconcile(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Reconcile the CDC history with each extract and return the inserts, updates and deletes missing from the log.

    Extracts do not correct the history, so a persistent mismatch is reported for every extract it affects.
    """
    lake = Lake(spark, source_dir, lake_dir)
    extracts_df = lake.source(ACCOUNTS)
    join_keys = [INGEST_TIME, *ACCOUNTS.keys]
    values_struct = F.struct(*NON_SECRET_COLUMNS)
    snapshots_df = deduplicate_per_load(ACCOUNTS, extracts_df).select(
        *join_keys, values_struct.alias("seen")
    )
    cdc_state_df = as_of_each_load(
        sync_cdc_history(lake), extracts_df, INGEST_TIME
    ).select(*join_keys, values_struct.alias("logged"))
    snapshot_values = F.col("seen")
    cdc_values = F.col("logged")
    unmatched_finding = F.when(cdc_values.isNull(), "missed_insert").when(
        snapshot_values.isNull(), "missed_delete"
    )
    changed_columns = concat_matching_names(
        {
            name: ~snapshot_values[name].eqNullSafe(cdc_values[name])
            for name in NON_SECRET_COLUMNS
        }
    )
    return (
        snapshots_df.join(cdc_state_df, join_keys, "full")
        .filter(~snapshot_values.eqNullSafe(cdc_values))
        .select(
            *join_keys,
            unmatched_finding.otherwise("missed_update").alias("finding"),
            F.when(unmatched_finding.isNull(), changed_columns).alias(
                "changed_columns"
            ),
        )
    )
