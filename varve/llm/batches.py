"""Helpers for running Python UDFs over text in size-bounded Arrow batches, and shared array utilities."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Bounds task memory, since intermediate arrays use tens of bytes per byte of text.
SLICE_BYTES = 1 << 20


class WorkerSingleton:
    """An object built lazily from broadcast arguments, once per Python worker, and reused across tasks.

    The arguments must be plain data, and the caller must ensure they are small enough to broadcast.
    """

    def __init__(self, spark: SparkSession, build: Callable, *arguments):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.StringArray]]:
    """Yield (row slice, texts) chunks of up to `max_bytes`, with nulls as empty. An oversized text is never split."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        limit = max_bytes + (end_offsets[start - 1] if start else 0)
        row_slice = slice(
            start, max(start + 1, int(np.searchsorted(end_offsets, limit, "right")))
        )
        yield row_slice, texts[row_slice].cast(pa.string()).fill_null("")
        start = row_slice.stop
    # Workers are reused across tasks, and Arrow's pool would otherwise retain the freed memory.
    pa.default_memory_pool().release_unused()


def apply_text_udf(
    func: Callable[[pa.StringArray], pa.Array],
    return_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply `func` as an Arrow UDF over size-bounded slices of a text column. It must return one value per text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_slices(batch):
                yield func(texts)

    return F.arrow_udf(apply, return_type)(text)


def to_utf8_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets, including the final end offset."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
    """Build a string array from UTF-8 bytes and offsets."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def lookup_indices(keys: pa.Array, query_keys: pa.Array) -> np.ndarray:
    """Return the index of each query key in `keys`, or -1 if missing. Neither array may contain duplicates.

    The hash table is built on `query_keys`, which is the smaller side and fits in the CPU cache.
    """
    query_indices = pc.index_in(keys, value_set=query_keys).fill_null(-1).to_numpy()
    matched_indices = np.flatnonzero(query_indices >= 0)
    positions = np.full(len(query_keys), -1)
    positions[query_indices[matched_indices]] = matched_indices
    return positions
