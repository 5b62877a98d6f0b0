"""A persisted SCD Type 2 history built from a stream of changes that may arrive out of order."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.columns import INGEST_TIME, VALID_FROM, VALID_TO
from varve.domain.cleaning import unchanged
from varve.functions.dates import timestamp_literal
from varve.operators.joins import semi_join, anti_join
from varve.operators.keys import deduplicate_by_key
from varve.operators.layout import filter_by_key_ranges, pruned_semi_join
from varve.operators.loads import get_load_time_range
from varve.operators.rules import Rule, enforce_rules, passes_rules, rule_counts
from varve.operators.versions import apply_changes
from varve.sources.lake import Lake
from varve.sources.tables import CLOSED, CURRENT, ROWS, Sections
from varve.streaming.runner import run_until_complete
from varve.streaming.totals import upsert_counts

# Maximum number of late-arriving keys to broadcast for filtering the log during the scan.
MAX_BROADCAST_KEYS = 1_000_000


@dataclass(frozen=True)
class TrackingConfig:
    """Configuration for converting a table's changes into SCD Type 2 versions.

    Raw rows are validated against `rules`, then deduplicated on `keys` and the `sequence` timestamp by keeping
    the greatest row, compared by `order` first. The result is passed to `clean`. The remaining fields are
    forwarded to `apply_changes`, with `deletes` given as a SQL predicate.
    """

    keys: Sequence[str]
    rules: Sequence[Rule] = ()
    clean: Callable[[DataFrame], DataFrame] = unchanged
    tracked: Sequence[str] | None = None
    sequence: str = INGEST_TIME
    order: Sequence[str] = ()
    deletes: str = "false"
    omitted: Sequence[str] = ()
    continuous: bool = False


class ChangeHistory:
    """A history backed by three tables: the raw changes (`log`), their `rule_counts`, and the `versions`.

    Open and closed versions are stored separately, in files clustered by key range, and a batch rewrites only the
    files that contain its keys. In-order changes need only the open versions. A late-arriving change can split a
    version, and only the log has the changes within that version's validity period, so keys with late changes are
    replayed from the log. Log files are sorted by key, which lets the replay skip unrelated data.
    """

    def __init__(
        self, lake: Lake, name: str, changes_df: DataFrame, tracking: TrackingConfig
    ):
        """Open the history, or create it from the schema of `changes_df`."""
        self.name = name
        self.tracking = tracking
        self.log = lake.table("streaming/bronze", name, changes_df.schema)
        data_schema = (
            tracking.clean(changes_df)
            .drop(tracking.sequence, *tracking.omitted)
            .schema.toNullable()
        )
        versions_schema = data_schema.add(VALID_FROM, "timestamp").add(
            VALID_TO, "timestamp"
        )
        self.versions = lake.table("streaming/silver", name, versions_schema)
        counts_ddl = "column_name string, rule string, action string, passed bigint, failed bigint"
        self.rule_counts = lake.table(
            "streaming/quality", name, f"{tracking.sequence} timestamp, {counts_ddl}"
        )
        self.versions.create_if_missing()

    def consume(self, stream_df: DataFrame) -> DataFrame:
        """Apply all unprocessed changes from the stream and return all versions."""
        run_until_complete(
            stream_df,
            self.versions.checkpoint,
            lambda batch_df, batch_id: self.apply(batch_df, batch_id=batch_id),
        )
        return self.versions.read()

    def open_versions(self) -> DataFrame:
        return self.versions.read(CURRENT)

    def apply(self, batch_df: DataFrame, **progress: Any) -> None:
        """Apply one batch and commit `progress` with it. Duplicate changes leave the versions unchanged.

        Violating a 'fail' rule raises `RuleViolation`, and no part of the batch is committed.
        """
        if self.versions.has_batch(progress.get("batch_id")):
            return
        config = self.tracking
        log_folders = self.log.write(batch_df.sortWithinPartitions(*config.keys))
        changes_df = self.log.read_folders(log_folders)
        enforce_rules(changes_df, config.rules, self.name)
        if config.rules:
            counts_df = rule_counts(changes_df, config.rules, [config.sequence])
            upsert_counts(
                self.rule_counts,
                counts_df,
                [config.sequence, "column_name", "rule", "action"],
                **progress,
            )
        min_time, max_time = get_load_time_range(changes_df, config.sequence)
        if min_time is None:
            return
        high_watermark = self.versions.progress.get("newest", min_time - 1)
        versions_df, retained = (
            self._extended(changes_df)
            if min_time > high_watermark
            else self._replayed(changes_df, high_watermark)
        )
        section_col = F.when(F.col(VALID_TO).isNull(), CURRENT).otherwise(CLOSED)
        new_sections = self.versions.write_sections(
            versions_df, section_col, [*config.keys, VALID_FROM]
        )
        # Commit the versions last, so that a restart before that point reprocesses this batch.
        self.log.add({ROWS: log_folders}, **progress)
        self.versions.add(
            new_sections, retained, newest=max(max_time, high_watermark), **progress
        )

    def logged(self, keys_df: DataFrame) -> DataFrame:
        """Return the logged changes for the distinct keys in `keys_df`."""
        keys = list(self.tracking.keys)
        pruned_df = filter_by_key_ranges(self.log.read(), keys_df, keys[0])
        if keys_df.count() <= MAX_BROADCAST_KEYS:
            return pruned_df.join(F.broadcast(keys_df), keys, "left_semi")
        # This join shuffles, so deduplicate first to limit skew from hot keys.
        return semi_join(self._counting(pruned_df), keys_df, keys)

    def _extended(self, changes_df: DataFrame) -> tuple[DataFrame, Sections]:
        """Return the versions to write and the files to retain for a batch with no late changes."""
        open_df, retained = self._files_of(CURRENT, changes_df)
        return self._versions(open_df, changes_df), retained

    def _replayed(
        self, changes_df: DataFrame, high_watermark: int
    ) -> tuple[DataFrame, Sections]:
        """Like `_extended`, but rebuild keys with a change at or before `high_watermark` from their full log."""
        keys = self.tracking.keys
        late_keys_df = (
            changes_df.filter(
                F.col(self.tracking.sequence) <= timestamp_literal(high_watermark)
            )
            .select(*keys)
            .distinct()
        )
        open_df, retained_open = self._files_of(CURRENT, changes_df)
        closed_df, retained_closed = self._files_of(CLOSED, late_keys_df)
        versions_df = self._versions(
            anti_join(open_df, late_keys_df, keys),
            changes_df.unionByName(self.logged(late_keys_df)),
        )
        return (
            versions_df.unionByName(anti_join(closed_df, late_keys_df, keys)),
            retained_open | retained_closed,
        )

    def _files_of(self, section: str, keys_df: DataFrame) -> tuple[DataFrame, Sections]:
        affected_df, retained_paths = self.versions.split(
            section, lambda df: pruned_semi_join(df, keys_df, self.tracking.keys)
        )
        return affected_df, {section: retained_paths}

    def _counting(self, changes_df: DataFrame) -> DataFrame:
        """Filter out changes that violate a 'drop' rule, then deduplicate by key and sequence timestamp."""
        config = self.tracking
        return deduplicate_by_key(
            changes_df.filter(passes_rules(config.rules, "drop")),
            [*config.keys, config.sequence],
            config.order,
        )

    def _versions(self, open_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        config = self.tracking
        return apply_changes(
            open_df,
            config.clean(self._counting(changes_df)),
            config.keys,
            config.sequence,
            config.tracked,
            F.expr(config.deletes),
            config.omitted,
            config.continuous,
            clustered=True,
        )
