"""Corpus storage as one stream of token ids in ascending `doc_id` order, in patched frame-of-reference (PFOR) blocks.

A token directory holds two tables. Spark writes both, so a failed task leaves no partial output on any file system.

    segments  one row per run of complete documents: the `part` (file) and `offset` within it, `n_tokens`, the
              `doc_ids` and their `lengths`, and the token ids as `blocks` in the binary format of `varve.llm.pfor`
    parts     the start offset of each part in the stream; written last, so that incomplete output cannot be read

Readers return ids as little-endian unsigned 32-bit integers, ready for `numpy.frombuffer`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varve.llm import pfor
from varve.llm.batches import lengths_to_offsets, iter_text_slices
from varve.llm.tokenizer import ENCODE_BYTES, create_shared_encoder

SEGMENT_SCHEMA = "part int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, blocks binary"
PART_SCHEMA = "part int, part_start long"

# Files are range-partitioned by id and a text prefix of this length, so that a skewed id is spread across tasks.
BOUNDARY_CHARS = 64

# Each row holds megabytes of bit-packed data, which does not compress and is too large to buffer hundreds at a time.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}


def write_tokens(
    documents: DataFrame,
    token_dir: str,
    tokenizer_path: str,
    end_id: int,
    percentile: float = pfor.PERCENTILE,
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids to a new directory.

    A null or empty text produces only `end_id`. Rows are sorted by id (nulls first), then by text, and duplicate
    rows are preserved. Empty input produces a directory with no tokens. The shuffle and sort happen before
    tokenization because texts are smaller than their token ids.
    """
    spark = documents.sparkSession
    encoder = create_shared_encoder(spark, tokenizer_path)

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"], ENCODE_BYTES):
                encoded = encoder.get().encode(texts)
                doc_offsets = encoded.offsets.to_numpy().astype(np.int64)
                ids = np.insert(
                    encoded.values.to_numpy().view(np.uint32), doc_offsets[1:], end_id
                )
                list_offsets = [0, len(texts)]
                yield pa.record_batch(
                    {
                        "part": batch["part"][:1],
                        "offset": [offset],
                        "n_tokens": [len(ids)],
                        "doc_ids": pa.ListArray.from_arrays(
                            list_offsets, batch["doc_id"][row_slice]
                        ),
                        "lengths": pa.ListArray.from_arrays(
                            list_offsets, np.diff(doc_offsets) + 1
                        ),
                        "blocks": [pfor.pack(ids, percentile)],
                    }
                )
                offset += len(ids)

    (
        documents.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id", F.substring("text", 1, BOUNDARY_CHARS))
        .sortWithinPartitions("doc_id", "text")
        .withColumn("part", F.spark_partition_id())
        .mapInArrow(encode_segments, SEGMENT_SCHEMA)
        .write.options(**_WRITE_OPTIONS)
        .parquet(f"{token_dir}/segments")
    )
    part_sizes = (
        spark.read.schema(SEGMENT_SCHEMA)
        .parquet(f"{token_dir}/segments")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n"))
    )
    part_start = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    part_sizes.select("part", part_start.alias("part_start")).write.parquet(
        f"{token_dir}/parts"
    )


def _read_segments(spark: SparkSession, token_dir: str) -> DataFrame:
    # Safe to broadcast: with one small row per file, the table is smaller than the file listing.
    parts = F.broadcast(spark.read.schema(PART_SCHEMA).parquet(f"{token_dir}/parts"))
    segments = (
        spark.read.schema(SEGMENT_SCHEMA)
        .parquet(f"{token_dir}/segments")
        .join(parts, "part")
    )
    return segments.withColumn("start", F.col("part_start") + F.col("offset"))


def read_tokens(spark: SparkSession, token_dir: str) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the stream, `n_tokens` and binary `ids`, including the end id."""

    def unpack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, blocks in zip(*batch.columns):
                offsets = lengths_to_offsets(lengths.values.to_numpy())
                ids = pfor.unpack(blocks.as_py())
                buffers = [
                    None,
                    pa.py_buffer((4 * offsets).astype(np.int32)),
                    pa.py_buffer(ids),
                ]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values,
                        "start": start.as_py() + offsets[:-1],
                        "n_tokens": lengths.values,
                        "ids": pa.Array.from_buffers(
                            pa.binary(), len(lengths), buffers
                        ),
                    }
                )

    segments = _read_segments(spark, token_dir).select(
        "start", "doc_ids", "lengths", "blocks"
    )
    return segments.mapInArrow(
        unpack_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_token_range(
    spark: SparkSession, token_dir: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens in [`start`, `stop`), as one row of `start` and binary `ids` per overlapping segment.

    The block index allows seeking to the first requested id, so blocks outside the range are not decoded.
    """

    def unpack_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment_start, blocks in zip(
                batch["start"].to_pylist(), batch["blocks"]
            ):
                ids = pfor.unpack(
                    blocks.as_py(), max(start - segment_start, 0), stop - segment_start
                )
                yield pa.record_batch(
                    {"start": [max(start, segment_start)], "ids": [ids.tobytes()]}
                )

    overlaps_range = (F.col("start") < stop) & (
        F.col("start") + F.col("n_tokens") > start
    )
    segments = (
        _read_segments(spark, token_dir)
        .filter(overlaps_range)
        .select("start", "blocks")
    )
    return segments.mapInArrow(unpack_range, "start long, ids binary")
