"""Incremental line-level deduplication, which removes boilerplate such as menus and licence notices.

State is stored as LSM-style sorted runs: tables of line hashes and their document frequencies, bucketed and
sorted by hash. Each batch adds a run at level 0, and a full level is compacted into a single run at the next
level. The batch's hashes are then sort-merge joined with each run, without shuffling the runs, and its lines
are anti-joined against the frequent hashes.

Lines are normalized before hashing by trimming ASCII whitespace and lowercasing A-Z.
"""

import re
import string
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.llm.corpus import evaluate_once, document_key, wrap_with_key, text_or_empty
from varve.session import materialize, new_scratch_dir
from varve.sources import files

MIN_DOCUMENTS = 10
MIN_CHARS = 1
RUNS_PER_LEVEL = 4

# Lines found in at least HOT_DOCUMENTS documents are dropped before the shuffle by a broadcast anti-join.
# The broadcast is capped at MAX_HOT_LINES 16-byte hashes.
HOT_DOCUMENTS = 1000
MAX_HOT_LINES = 100_000

RUN_SCHEMA = "hash binary, documents long"

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_RUN_NAME = re.compile(r"level-(\d+)-batches-(\d+)-(\d+)-buckets-(\d+)")


class Run(NamedTuple):
    level: int
    first_batch: int
    last_batch: int
    buckets: int

    @property
    def name(self) -> str:
        return f"level-{self.level}-batches-{self.first_batch}-{self.last_batch}-buckets-{self.buckets}"


def hash_lines(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return one row per line with the document `key`, `line` number and 128-bit `hash` of the normalized line.

    Lines shorter than `min_chars` after normalization get a null hash and are never dropped.
    """
    exploded = F.posexplode(F.split(text_or_empty(), "\n")).alias("line", "raw")
    lines = documents.select(document_key().alias("key"), exploded)
    stripped = F.btrim("raw", F.lit(_WHITE_SPACE))
    digest = F.sha2(
        F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase), 256
    )
    line_hash = F.when(
        F.length(stripped) >= min_chars, F.unhex(F.substring(digest, 1, 32))
    )
    return lines.select("key", "line", line_hash.alias("hash"))


class LineRunStore:
    """Single-writer store for the sorted runs in one directory.

    Each run is committed atomically and supersedes the runs in its batch range, so a job can be interrupted safely.
    `buckets` is the number of files per run. It is fixed by the first run and defaults to the shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        runs_per_level: int = RUNS_PER_LEVEL,
        buckets: int | None = None,
    ):
        if runs_per_level < 2:
            raise ValueError("a level must take at least two runs")
        self.spark = spark
        self.folder = folder
        self.runs_per_level = runs_per_level
        run_buckets = [run.buckets for run in self.runs()]
        self.buckets = (
            run_buckets[0]
            if run_buckets
            else buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )

    def runs(self) -> list[Run]:
        """List the active runs, oldest first, excluding those superseded by compaction."""
        matches = (
            _RUN_NAME.fullmatch(name)
            for name in files.list_modification_times(self.spark, self.folder)
        )
        stored_runs = [Run(*map(int, match.groups())) for match in matches if match]
        active_runs: list[Run] = []
        for run in sorted(stored_runs, key=lambda run: (run.first_batch, -run.level)):
            if not active_runs or run.first_batch > active_runs[-1].last_batch:
                active_runs.append(run)
        return active_runs

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Add a batch of `hash_lines` output and compact any full levels.

        A `batch_id` at or below the latest stored ID is treated as a replay and is not written.
        """
        if all(run.last_batch < batch_id for run in self.runs()):
            hash_doc_pairs = (
                lines.filter(F.col("hash").isNotNull()).select("hash", "key").distinct()
            )
            counts = hash_doc_pairs.groupBy("hash").agg(F.count("*").alias("documents"))
            self._write(counts, Run(0, batch_id, batch_id, self.buckets))
        while input_runs := self._full_level():
            merged = Run(
                input_runs[0].level + 1,
                input_runs[0].first_batch,
                input_runs[-1].last_batch,
                self.buckets,
            )
            self._write(self._merge(input_runs), merged)

    def known_documents(self, lines: DataFrame) -> DataFrame:
        """Return each distinct `hash` in `lines` with its document frequency across all runs as `documents`."""
        hashes = lines.select("hash").dropna().distinct()
        counts = hashes.repartition(self.buckets, "hash").withColumn("total", F.lit(0))
        for run in self.runs():
            joined = counts.join(self._read_sorted(run).hint("merge"), "hash", "left")
            counts = joined.select(
                "hash", (F.col("total") + F.zeroifnull("documents")).alias("total")
            )
        return counts.withColumnRenamed("total", "documents")

    def anti_join(self, lines: DataFrame, min_documents: int) -> DataFrame:
        """Filter `hash_lines` output to the lines whose stored document frequency is below `min_documents`."""
        frequent = materialize(
            self.known_documents(lines).filter(F.col("documents") >= min_documents)
        )
        hot_keys = (
            frequent.filter(F.col("documents") >= HOT_DOCUMENTS)
            .orderBy(F.desc("documents"))
            .limit(MAX_HOT_LINES)
        )
        infrequent_lines = (
            lines.filter(F.col("hash").isNotNull())
            .join(F.broadcast(hot_keys), "hash", "left_anti")
            .join(frequent.hint("merge"), "hash", "left_anti")
        )
        return lines.filter(F.col("hash").isNull()).unionByName(infrequent_lines)

    def _full_level(self) -> list[Run]:
        runs = self.runs()
        level_runs = [run for run in runs if run.level == runs[-1].level]
        return level_runs if len(level_runs) >= self.runs_per_level else []

    def _merge(self, runs: list[Run]) -> DataFrame:
        # Read as plain Parquet: Spark 4.1 treats a union of bucketed scans as bucketed and would not sum across runs.
        df = self.spark.read.schema(RUN_SCHEMA).parquet(
            *(f"{self.folder}/{run.name}" for run in runs)
        )
        return df.groupBy("hash").agg(F.sum("documents").alias("documents"))

    # Spark keeps bucketing metadata only in the catalog, so a run is registered as an external table while it is
    # written or opened.

    def _write(self, counts: DataFrame, run: Run) -> None:
        table = f"line_run_{uuid.uuid4().hex}"
        staging_path = f"{self.folder}/drafts/{table}"
        writer = (
            counts.repartition(run.buckets, "hash")
            .write.bucketBy(run.buckets, "hash")
            .sortBy("hash")
        )
        writer.saveAsTable(table, format="parquet", path=staging_path)
        self.spark.sql(f"DROP TABLE {table}")
        files.move_into_place(self.spark, staging_path, f"{self.folder}/{run.name}")

    def _read_sorted(self, run: Run) -> DataFrame:
        table = f"line_run_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {table} ({RUN_SCHEMA}) USING parquet "
            f"CLUSTERED BY (hash) SORTED BY (hash) INTO {run.buckets} BUCKETS LOCATION {{path}}",
            path=f"{self.folder}/{run.name}",
        )
        df = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")
        return df


def _with_kept_lines(documents: DataFrame, kept_lines: DataFrame) -> DataFrame:
    line_numbers = kept_lines.groupBy("key").agg(
        F.sort_array(F.collect_set("line")).alias("kept")
    )
    lines = F.split(text_or_empty("document.text"), "\n")
    kept_indices = F.coalesce("kept", F.array())
    filtered_lines = evaluate_once(
        lines,
        lambda all_lines: F.transform(kept_indices, lambda index: all_lines[index]),
    )
    return (
        wrap_with_key(documents)
        .join(line_numbers, "key", "left")
        .select(
            "document",
            F.size(lines).cast("long").alias("n_lines"),
            (F.size(lines) - F.size(kept_indices)).cast("long").alias("n_dropped"),
            F.array_join(filtered_lines, "\n").alias("kept_text"),
        )
    )


def dedup_batch(
    documents: DataFrame,
    store: LineRunStore,
    batch_id: int,
    min_documents: int = MIN_DOCUMENTS,
    min_chars: int = MIN_CHARS,
) -> DataFrame:
    """Add a batch to `store` and drop its lines found in at least `min_documents` documents across all batches so far.

    The output schema matches `dedup_lines`. Retrying a batch after an interruption does not double-count it.
    """
    lines = materialize(hash_lines(documents, min_chars))
    store.add(lines, batch_id)
    return _with_kept_lines(documents, store.anti_join(lines, min_documents))


def dedup_lines(
    documents: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_chars: int = MIN_CHARS,
    batches: int = RUNS_PER_LEVEL,
) -> DataFrame:
    """Drop all occurrences of lines found in at least `min_documents` documents.

    Lines shorter than `min_chars` after normalization are never dropped. Returns each input row as a `document`
    struct, with `n_lines`, `n_dropped` and `kept_text`. Null or empty text counts as one empty line. Rows with the
    same ID and text count as one document, but each produces an output row.

    The corpus is split into `batches` batches to reduce the size of each counting shuffle. All batches are added
    before filtering, so lines that only reach the threshold in a later batch are also dropped from earlier ones.
    """
    spark = documents.sparkSession
    store = LineRunStore(spark, new_scratch_dir(spark, "line-runs"))
    lines = materialize(hash_lines(documents, min_chars))
    for batch_id in range(batches):
        store.add(
            lines.filter(F.pmod(F.xxhash64("key"), F.lit(batches)) == batch_id),
            batch_id,
        )
    return _with_kept_lines(documents, store.anti_join(lines, min_documents))
