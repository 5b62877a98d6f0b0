"""A persisted change feed derived from a table of full extracts."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.columns import (
    COMMIT_TIMESTAMP,
    COMMIT_VERSION,
    INGEST_TIME,
    REVISION,
    STANDS,
)
from varve.domain.entities import REACTIONS, Entity
from varve.functions.dates import timestamp_literal
from varve.operators.changes import change_feed, load_before
from varve.operators.loads import filter_from_load, build_load_sequence
from varve.sources import files
from varve.sources.lake import Lake
from varve.sources.load_tables import LEDGER, LoadTable


class ChangeFeed:
    """An append-only Parquet folder that any file stream can consume.

    Each run atomically adds one `revision`, partitioned by the commit version of each extract. Late-arriving rows
    can invalidate published changes. The revision then retracts those changes by repeating them with `stands` set
    to false, and adds the corrected ones, so consumers only need to read the delta.
    """

    def __init__(self, lake: Lake, entity: Entity):
        self.lake = lake
        self.entity = entity
        self.extracts = lake.source(entity)
        changes_df = self._changes(build_load_sequence(self.extracts), None)
        self.table = LoadTable(
            lake.spark, lake.path("changes", entity.name), changes_df.schema
        )
        self.folder = f"{self.table.path}/feed"
        # A stream that starts on an empty folder expects the partition columns last.
        data_schema = changes_df.drop(COMMIT_VERSION).schema.add(STANDS, "boolean")
        self._stored_schema = data_schema.add(REVISION, "long").add(
            COMMIT_VERSION, "long"
        )

    def catch_up(self) -> None:
        """Publish changes for new extracts, and corrections for extracts with late-arriving rows."""
        spark = self.lake.spark
        files.make_folder(spark, self.folder)
        if not (pending := self.table.pending(self.extracts)):
            return
        loads_df = build_load_sequence(pending.ledger)
        revision_count = len(files.list_modification_times(spark, self.folder))
        self._require_extract(load_before(loads_df, pending.first))
        changes_df = self._changes(loads_df, pending.first).withColumn(
            STANDS, F.lit(True)
        )
        # Compare with the feed folder rather than the ledger, which can be stale after an interrupted run.
        published_df = filter_from_load(self._stored(), pending.first, COMMIT_TIMESTAMP)
        is_correction = revision_count > 0 and not published_df.isEmpty()
        if is_correction:
            changes_df = self._net(
                changes_df.unionByName(
                    published_df.withColumn(STANDS, ~F.col(STANDS)).drop(REVISION)
                )
            )
        temp_path = f"{self.table.path}/_drafts/{uuid.uuid4().hex}"
        changes_df.write.partitionBy(COMMIT_VERSION).parquet(temp_path)
        files.move_into_place(
            spark, temp_path, f"{self.folder}/{REVISION}={revision_count + 1}"
        )
        self.table.publish(
            {LEDGER: [pending.folder]},
            corrected=is_correction or self.table.progress.get("corrected"),
        )

    def read(self) -> DataFrame:
        """Return the net changes after retractions, as if every row had arrived on time."""
        changes_df = (
            self._net(self._stored())
            if self.table.progress.get("corrected")
            else self._stored()
        )
        return changes_df.select(self.table.schema.names)

    def stream(self) -> DataFrame:
        """Stream every change and correction, with its `revision` and `stands` flag."""
        return self.lake.stream(self.folder, self._stored_schema).select(
            *self.table.schema.names, REVISION, STANDS
        )

    def _stored(self) -> DataFrame:
        return self.lake.spark.read.schema(self._stored_schema).parquet(self.folder)

    def _net(self, changes_df: DataFrame) -> DataFrame:
        """Cancel changes against their retractions and return the remaining rows."""
        net_count = F.sum(F.when(F.col(STANDS), 1).otherwise(-1)).alias("_balance")
        net_df = (
            changes_df.groupBy(self.table.schema.names)
            .agg(net_count)
            .filter(F.col("_balance") != 0)
        )
        return net_df.withColumn(STANDS, F.col("_balance") > 0).drop("_balance")

    def _changes(self, loads_df: DataFrame, first_load: int | None) -> DataFrame:
        return change_feed(self.extracts, self.entity.keys, loads_df, first_load).drop(
            *self.entity.secrets
        )

    def _require_extract(self, load_time: int | None) -> None:
        if (
            load_time is not None
            and self.extracts.filter(
                F.col(INGEST_TIME) == timestamp_literal(load_time)
            ).isEmpty()
        ):
            raise ValueError(
                f"{self.entity.name} no longer holds the extract that the new ones must be compared with"
            )


def refresh_change_feed(lake: Lake, entity: Entity) -> ChangeFeed:
    """Update the entity's change feed and return it."""
    feed = ChangeFeed(lake, entity)
    feed.catch_up()
    return feed


def reactions_change_feed(
    spark: SparkSession, source_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Convert the reaction extracts into a persisted feed of inserts, deletes, and update preimages and postimages."""
    return refresh_change_feed(Lake(spark, source_dir, lake_dir), REACTIONS).read()
