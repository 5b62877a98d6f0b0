"""Names of the metadata columns added by the lakehouse layers."""

# Source tables: the timestamp of the load that ingested the row.
INGEST_TIME = "ingest_time"

# Load tables: the load's sequence number and the timestamp of the next load.
LOAD_NO = "load_no"
NEXT_LOAD = "next_load"

# Staging tables and the history tables merged from them: a hash of the row's values.
SHA_KEY = "sha_key"

# History tables (SCD Type 2): a version's validity interval and the reason it was closed.
VALID_FROM = "valid_from"
VALID_TO = "valid_to"
IS_CURRENT = "is_current"
END_REASON = "end_reason"

# Change feeds: the type of change and the load in which it occurred.
CHANGE_TYPE = "change_type"
COMMIT_VERSION = "commit_version"
COMMIT_TIMESTAMP = "commit_timestamp"

# Persisted change feeds: the run that published a change, and whether it applies or retracts an earlier change.
REVISION = "revision"
STANDS = "stands"

# CDC records: the transaction's position in the database log and the change's position within the transaction.
LOG_POSITION = "log_position"
SEQUENCE_NO = "sequence_no"
