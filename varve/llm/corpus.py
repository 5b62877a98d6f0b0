"""Helpers for reading corpus tables and joining results back to their source documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.sources import files

# Minimum compressed input size that justifies a separate task, and the minimum split size of Spark's file scan.
MIN_TASK_BYTES = 256 << 10
MIN_SPLIT_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small for the scan to use every core."""
    documents = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    n_bytes = files.size(spark, f"{data_dir}/documents.parquet")
    n_tasks = min(n_cores, n_bytes // MIN_TASK_BYTES)
    return (
        documents.repartition(n_tasks, "doc_id")
        if n_tasks > 1 and n_bytes < n_cores * MIN_SPLIT_BYTES
        else documents
    )


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def document_key() -> Column:
    """Build a join key that identifies a document even if its id is null or reused. Only duplicate rows share a key.

    Identical texts with different ids get different keys, so they do not skew a join.
    """
    # Match the nullability of a persisted key. A join would otherwise cast one side and add an extra shuffle.
    return F.struct("doc_id", F.xxhash64(text_or_empty())).cast(
        "struct<doc_id:long,digest:long>"
    )


def wrap_with_key(documents: DataFrame) -> DataFrame:
    """Return each row as a `key` and a `document` struct, avoiding name collisions with intermediate columns."""
    return documents.select(
        document_key().alias("key"), F.struct("*").alias("document")
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise recompute it for each array element."""
    return F.transform(F.array(value), func)[0]
