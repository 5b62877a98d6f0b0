"""Corpus-wide key counts and lookups that do not require the counts to fit on one machine.

Lookups use a head/tail split. The head, a bounded set of the most frequent keys, is broadcast and resolves most
occurrences map-side. The remaining tail occurrences contain no hot keys and are joined to the full table.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm.batches import (
    apply_text_udf,
    offsets_to_segment_ids,
    lookup_indices,
    iter_text_slices,
)
from varve.session import materialize

MAX_HEAD_KEYS = 1 << 19

# A task merges its buffered counts above twice this limit, and flushes them if the distinct keys still exceed it.
MAX_BUFFERED_KEYS = 1 << 19

KeyExtractor = Callable[[pa.StringArray], pa.ListArray]


def _merge_counts(keys: pa.Array, counts: np.ndarray | None = None) -> pa.RecordBatch:
    encoded = keys.dictionary_encode()
    totals = np.bincount(encoded.indices.to_numpy(), counts).astype(np.int64)
    return pa.record_batch({"key": encoded.dictionary, "count": totals})


def count_keys(
    documents: DataFrame, extract_keys: KeyExtractor, key_type: str
) -> DataFrame:
    """Return each `key` that `extract_keys` finds in the texts, with its total `count`."""

    def merge_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        combined = pa.concat_batches(buffer)
        return _merge_counts(combined["key"], combined["count"].to_numpy())

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for _, texts in iter_text_slices(batch["text"]):
                buffer.append(_merge_counts(extract_keys(texts).values))
                if sum(map(len, buffer)) > 2 * MAX_BUFFERED_KEYS:
                    buffer = [merge_buffer(buffer)]
                    if len(buffer[0]) > MAX_BUFFERED_KEYS:
                        yield buffer.pop()
        if buffer:
            yield merge_buffer(buffer)

    partial_counts = documents.select("text").mapInArrow(
        count_partition, f"key {key_type}, count long"
    )
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def most_frequent(counts: DataFrame, max_keys: int = MAX_HEAD_KEYS) -> DataFrame:
    """Return at most `max_keys` rows with the highest `count`, using a histogram of the counts to avoid a full sort."""
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("keys"))
        .orderBy(F.desc("count"))
        .limit(max_keys + 1)
    )
    histogram = histogram.toArrow()
    over_limit = np.flatnonzero(np.cumsum(histogram["keys"].to_numpy()) > max_keys)
    return counts.filter(
        F.col("count")
        > (histogram["count"][over_limit[0]].as_py() if len(over_limit) else 0)
    )


def sum_values(
    documents: DataFrame,
    extract_keys: KeyExtractor,
    head: DataFrame,
    lookup_values: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Sum the values of the keys in each row's text.

    `head` is a bounded table of `key` and `value`. `lookup_values` adds a `value` column for all other keys, null
    where there is no match. Returns a `document` struct (the row without its text), `n_keys`, `n_valued` and `total`.
    """
    head_broadcast = documents.sparkSession.sparkContext.broadcast(
        head.select("key", "value").toArrow().combine_chunks()
    )

    def summarize(texts: pa.StringArray) -> pa.StructArray:
        keys = extract_keys(texts)
        encoded = keys.values.dictionary_encode()
        offsets = keys.offsets.to_numpy()
        head_indices = lookup_indices(head_broadcast.value["key"], encoded.dictionary)
        codes = encoded.indices.to_numpy()
        values = np.append(head_broadcast.value["value"].to_numpy(), 0.0)[head_indices]
        totals = np.bincount(
            offsets_to_segment_ids(offsets), values[codes], len(texts)
        ).astype(np.float64)
        tail_indices = np.flatnonzero((head_indices < 0)[codes])
        tail = pa.ListArray.from_arrays(
            np.searchsorted(tail_indices, offsets).astype(np.int32),
            keys.values.take(tail_indices),
        )
        n_keys = np.diff(offsets).astype(np.int64)
        return pa.StructArray.from_arrays(
            [n_keys, totals, tail], ["n_keys", "total", "tail"]
        )

    summary_type = f"struct<n_keys:long,total:double,tail:array<{head.schema['key'].dataType.simpleString()}>>"
    summaries = documents.select(
        # Row ids are materialized before use so that a task retry cannot change them.
        F.monotonically_increasing_id().alias("row"),
        F.struct("*").dropFields("text").alias("document"),
        apply_text_udf(summarize, summary_type).alias("summary"),
    )
    summaries = materialize(summaries.select("row", "document", "summary.*"))
    tail_totals = (
        lookup_values(summaries.select("row", F.explode("tail").alias("key")))
        .groupBy("row")
        .agg(
            F.sum("value").alias("tail_total"),
            F.count_if(F.col("value").isNull()).alias("n_without_value"),
        )
    )
    return summaries.join(tail_totals, "row", "left").select(
        "document",
        "n_keys",
        (F.col("n_keys") - F.zeroifnull("n_without_value")).alias("n_valued"),
        (F.col("total") + F.zeroifnull("tail_total")).alias("total"),
    )
