"""BPE encoding and decoding. Long texts are encoded in parallel and merged by tree concatenation.

A long text is split recursively at its midpoint, regardless of token boundaries, and the leaves are encoded by
separate tasks. Adjacent leaves are then merged pairwise. A split only affects nearby tokens, so each merge re-encodes
a window around the boundary, doubling the window until its tokens match those on both sides.
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.llm.batches import apply_text_udf, iter_text_slices
from varve.llm.corpus import document_key, text_or_empty
from varve.llm.tokenizer import ENCODE_BYTES, create_shared_encoder

LEAF_CHARS = 32_768
INITIAL_WINDOW_CHARS = 128

# A window is accepted once this many tokens beyond the changed ones match the existing encoding on each side.
MIN_MATCHING_TOKENS = 8


class Encoded(NamedTuple):
    text: str
    ids: np.ndarray


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Recursively halve the text. Combining marks stay with their base character because they may be reordered."""
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    while middle < len(text) and unicodedata.category(text[middle]).startswith("M"):
        middle += 1
    if middle == len(text):
        return [text]
    return split_into_leaves(text[:middle], leaf_chars) + split_into_leaves(
        text[middle:], leaf_chars
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return int(mismatches[0]) if len(mismatches) else length


def join(
    left: Encoded, right: Encoded, encode_one: Callable[[str], np.ndarray]
) -> Encoded:
    """Merge the encodings of two adjacent texts by re-encoding a window around their boundary."""
    width = INITIAL_WINDOW_CHARS
    while True:
        tail_text = left.text[-width:]
        head_text = right.text[:width]
        tail = encode_one(tail_text)
        head = encode_one(head_text)
        window = encode_one(tail_text + head_text)
        prefix_length = _common_prefix_length(tail, window)
        suffix_length = _common_prefix_length(head[::-1], window[prefix_length:][::-1])
        n_stale_left = len(tail) - prefix_length
        n_stale_right = len(head) - suffix_length
        left_margin = _common_prefix_length(tail[::-1], left.ids[::-1]) - n_stale_left
        right_margin = _common_prefix_length(head, right.ids) - n_stale_right
        left_matches = left_margin >= MIN_MATCHING_TOKENS or width >= len(left.text)
        right_matches = right_margin >= MIN_MATCHING_TOKENS or width >= len(right.text)
        if left_matches and right_matches:
            boundary_ids = window[prefix_length : len(window) - suffix_length]
            ids = np.concatenate(
                [
                    left.ids[: len(left.ids) - n_stale_left],
                    boundary_ids,
                    right.ids[n_stale_right:],
                ]
            )
            return Encoded(left.text + right.text, ids)
        width *= 2


def merge_leaves(
    leaves: Sequence[Encoded], encode_one: Callable[[str], np.ndarray]
) -> Encoded:
    """Merge the encoded leaves pairwise into a single encoding."""
    if len(leaves) == 1:
        return leaves[0]
    middle = len(leaves) // 2
    return join(
        merge_leaves(leaves[:middle], encode_one),
        merge_leaves(leaves[middle:], encode_one),
        encode_one,
    )


def encode(
    documents: DataFrame,
    tokenizer_path: str,
    decoded: bool = False,
    leaf_chars: int = LEAF_CHARS,
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, token `ids` and, if `decoded` is set, the `decoded` text of those ids.

    Null or empty text yields no ids, and duplicate rows are preserved. Texts that fit in one leaf are encoded
    without a shuffle. Longer ones are shuffled, and a task collects the leaves of only one document at a time.
    """
    encoder = create_shared_encoder(documents.sparkSession, tokenizer_path)
    schema = "doc_id long, ids array<int>" + (", decoded string" if decoded else "")

    def build_output(doc_ids: pa.Array, ids: pa.ListArray) -> dict[str, pa.Array]:
        return {"doc_id": doc_ids, "ids": ids} | (
            {"decoded": encoder.get().decode(ids)} if decoded else {}
        )

    def encode_short_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"], ENCODE_BYTES):
                yield pa.record_batch(
                    build_output(
                        batch["doc_id"][row_slice], encoder.get().encode(texts)
                    )
                )

    def merge_document_leaves(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("leaf")
        parts = [
            Encoded(text.as_py(), ids.values.to_numpy())
            for text, ids in zip(leaves["text"], leaves["ids"])
        ]
        ids = pa.array(
            [merge_leaves(parts, encoder.get().encode_one).ids], pa.list_(pa.int32())
        )
        return pa.table(
            build_output(leaves["doc_id"][:1], ids) | {"repeats": leaves["repeats"][:1]}
        )

    def split_texts(texts: pa.StringArray) -> pa.ListArray:
        return pa.array(
            [split_into_leaves(text, leaf_chars) for text in texts.to_pylist()],
            pa.list_(pa.string()),
        )

    input_df = documents.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    is_long = (F.octet_length("text") > leaf_chars) & (F.length("text") > leaf_chars)
    encoded_long_df = (
        input_df.filter(is_long)
        .select(
            document_key().alias("key"),
            F.posexplode(apply_text_udf(split_texts, "array<string>")).alias(
                "leaf", "text"
            ),
        )
        .groupBy("key.doc_id", "key.digest", "leaf", "text")
        .agg(F.count("*").alias("repeats"))
        .withColumn(
            "ids",
            apply_text_udf(lambda texts: encoder.get().encode(texts), "array<int>"),
        )
        .groupBy("doc_id", "digest")
        .applyInArrow(merge_document_leaves, f"{schema}, repeats long")
        .withColumn("repeats", F.explode(F.sequence(F.lit(1), "repeats")))
        .drop("repeats")
    )
    return (
        input_df.filter(~is_long)
        .mapInArrow(encode_short_texts, schema)
        .unionByName(encoded_long_df)
    )


def decode(spark: SparkSession, ids: Column | str, tokenizer_path: str) -> Column:
    """Decode token id arrays to text, keeping special tokens. Null arrays count as empty; null ids are skipped."""
    encoder = create_shared_encoder(spark, tokenizer_path)

    def to_texts(id_lists: pa.Array) -> pa.Array:
        return encoder.get().decode(id_lists)

    return F.arrow_udf(to_texts, "string")(ids)
