"""Detect training documents that leak benchmark items.

The items are indexed with BM25. Each passage of each document is used as a query to retrieve all items that score
above a threshold. BM25 ignores word order, so each candidate is then verified by the word n-gram overlap of its
question and answer with the document. Matching ignores case and punctuation.
"""

import math
from collections import defaultdict
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.llm.batches import (
    WorkerSingleton,
    lengths_to_offsets,
    apply_text_udf,
    concat_ranges,
)
from varve.llm.bm25 import Bm25Index
from varve.llm.corpus import text_or_empty
from varve.llm.words import folded_words
from varve.session import materialize

# Items are indexed in chunks of at most this many words. Passages are twice as long and overlap by half,
# so a copied chunk is always fully contained in one passage.
PIECE_WORDS = 64

# Target size of the item text in one broadcast index. Larger item sets are searched in multiple passes.
MAX_INDEX_BYTES = 8 << 20

LEAKS_SCHEMA = "array<struct<item_id:long,score:double,question_overlap:double,answer_overlap:double>>"
_METRIC_FIELDS = [
    (name, pa.float64()) for name in ("score", "question_overlap", "answer_overlap")
]
_LEAKS_ARROW_TYPE = pa.list_(pa.struct([("item_id", pa.int64()), *_METRIC_FIELDS]))
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for flagging a benchmark item as leaked.

    An item is retrieved if a passage reaches `min_score`, as a fraction of an exact copy's BM25 score. A word matches
    if it is part of an n-gram of length `run_words` that also occurs in the document, or of a shorter question or
    answer found in full within the retrieved passages. The item is leaked if the fraction of matching words reaches
    `min_overlap` overall, or `min_part_overlap` in a question or answer of at least `distinctive_words` words.
    """

    min_score: float = 0.35
    run_words: int = 5
    min_overlap: float = 0.5
    min_part_overlap: float = 0.8
    distinctive_words: int = 13


def split_completion_items(benchmark: DataFrame) -> DataFrame:
    """Split each `text` into a `question` and an `answer` (its last sentence). A single sentence is the question."""
    text = text_or_empty()
    question = F.coalesce(
        F.nullif(F.regexp_extract(text, r"(?s)\A(.*[.?!:])\s+\S", 1), F.lit("")), text
    )
    answer = F.substr(text, F.length(question) + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def _ngram_hashes(terms: np.ndarray, length: int) -> np.ndarray:
    """Return the hash of every n-gram of `length` terms."""
    hashes = np.zeros(max(len(terms) - length + 1, 0), np.uint64)
    for shift in range(length):
        hashes = hashes * _HASH_BASE + terms[shift : shift + len(hashes)].astype(
            np.uint64
        )
    return hashes


class LeakFinder:
    """Indexes benchmark items and searches batches of texts for leaks."""

    def __init__(self, items: pa.Table, criteria: dict):
        self.criteria = LeakCriteria(**criteria)
        parts = folded_words(
            pa.concat_arrays(
                [items[name].combine_chunks() for name in ("question", "answer")]
            )
        )
        encoded = parts.values.dictionary_encode()
        terms = np.split(encoded.indices.to_numpy(), parts.offsets.to_numpy()[1:-1])
        tokenized_items = zip(
            items["item_id"].to_pylist(), terms[: len(items)], terms[len(items) :]
        )
        self.vocabulary = encoded.dictionary
        self.items = [
            item
            for item in tokenized_items
            if len(item[1]) + len(item[2]) >= self.criteria.run_words
        ]
        self.runs = [
            _ngram_hashes(np.concatenate(item[1:]), self.criteria.run_words)
            for item in self.items
        ]
        if self.items:
            chunks_by_item = [
                self._pieces(question, answer) for _, question, answer in self.items
            ]
            self.item_of = np.repeat(
                np.arange(len(chunks_by_item)),
                [len(chunks) for chunks in chunks_by_item],
            )
            self.index = Bm25Index(
                [chunk for chunks in chunks_by_item for chunk in chunks],
                len(self.vocabulary),
            )
            self.all_runs = pa.array(np.unique(np.concatenate(self.runs)))

    def _pieces(self, question: np.ndarray, answer: np.ndarray) -> list[np.ndarray]:
        """Chunk an item for indexing. A distinctive shorter part is also indexed alone, so it is not outweighed."""
        texts = [np.concatenate([question, answer])]
        if (
            len(shorter := min(question, answer, key=len))
            >= self.criteria.distinctive_words
        ):
            texts.append(shorter)
        return [
            chunk
            for text in texts
            for chunk in np.array_split(text, math.ceil(len(text) / PIECE_WORDS))
        ]

    def find(self, texts: pa.StringArray) -> pa.ListArray:
        leaks = [[] for _ in range(len(texts))]
        if not self.items:
            return pa.array(leaks, _LEAKS_ARROW_TYPE)
        words = folded_words(texts)
        terms = (
            pc.index_in(words.values, value_set=self.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        offsets = words.offsets.to_numpy().astype(np.int64)
        passage_counts = np.maximum(-(-np.diff(offsets) // PIECE_WORDS) - 1, 1)
        passage_to_text = np.repeat(np.arange(len(texts)), passage_counts)
        starts = (
            offsets[passage_to_text]
            + concat_ranges(np.zeros_like(passage_counts), passage_counts) * PIECE_WORDS
        )
        stops = np.minimum(starts + 2 * PIECE_WORDS, offsets[passage_to_text + 1])
        passages, entries, scores = self._retrieve(terms, starts, stops)

        # Skip matches whose passage shares no n-gram with any item, since they cannot be verified.
        ngrams = _ngram_hashes(
            np.append(terms, np.full(self.criteria.run_words - 1, -1)),
            self.criteria.run_words,
        )
        is_shared = pc.is_in(ngrams, value_set=self.all_runs).to_numpy(
            zero_copy_only=False
        )
        shared_prefix_sum = lengths_to_offsets(is_shared)
        candidates = defaultdict(list)
        for match in np.flatnonzero(
            shared_prefix_sum[stops[passages]] > shared_prefix_sum[starts[passages]]
        ):
            candidates[
                passage_to_text[passages[match]], self.item_of[entries[match]]
            ].append(match)

        for (text_idx, item_idx), matches in candidates.items():
            text_slice = slice(
                offsets[text_idx],
                max(
                    offsets[text_idx],
                    offsets[text_idx + 1] - self.criteria.run_words + 1,
                ),
            )
            passage_terms = terms[
                starts[passages[matches]].min() : stops[passages[matches]].max()
            ]
            if overlaps := self._verify(
                item_idx, ngrams[text_slice][is_shared[text_slice]], passage_terms
            ):
                leaks[text_idx].append(
                    (
                        self.items[item_idx][0],
                        min(scores[matches].max(), 1.0),
                        *overlaps,
                    )
                )
        return pa.array(leaks, _LEAKS_ARROW_TYPE)

    def _retrieve(
        self, terms: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> list[np.ndarray]:
        """Query the index with the distinct in-vocabulary terms of each passage."""
        positions = starts[:, None] + np.arange(2 * PIECE_WORDS)
        sorted_terms = np.sort(
            np.append(terms, np.int32(-1))[
                np.where(positions < stops[:, None], positions, -1)
            ],
            axis=1,
        )
        is_first_occurrence = np.diff(sorted_terms, axis=1, prepend=-1) > 0
        passages = np.repeat(
            np.arange(len(sorted_terms)), is_first_occurrence.sum(axis=1)
        )
        return self.index.search(
            passages, sorted_terms[is_first_occurrence], self.criteria.min_score
        )

    def _verify(
        self, item_idx: int, text_ngrams: np.ndarray, passage_terms: np.ndarray
    ) -> list[float | None] | None:
        """Return the question and answer overlap ratios if the item meets the leak criteria, otherwise None."""
        (_, question, answer), criteria = self.items[item_idx], self.criteria
        is_matched = (
            np.convolve(
                np.isin(self.runs[item_idx], text_ngrams),
                np.ones(criteria.run_words, int),
            )
            > 0
        )
        part_masks = [is_matched[: len(question)], is_matched[len(question) :]]
        for mask, terms in zip(part_masks, (question, answer)):
            if 0 < len(terms) < criteria.run_words:
                mask |= _ngram_hashes(terms, len(terms))[0] in _ngram_hashes(
                    passage_terms, len(terms)
                )
        distinctive = [
            mask for mask in part_masks if len(mask) >= criteria.distinctive_words
        ]
        if is_matched.mean() >= criteria.min_overlap or any(
            m.mean() >= criteria.min_part_overlap for m in distinctive
        ):
            return [mask.mean() if len(mask) else None for mask in part_masks]
        return None


def _build_leaks_column(items: DataFrame, criteria: LeakCriteria) -> Column:
    finder = WorkerSingleton(
        items.sparkSession, LeakFinder, items.toArrow(), asdict(criteria)
    )
    return apply_text_udf(
        lambda texts: finder.get().find(texts), LEAKS_SCHEMA, "document.text"
    )


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    max_index_bytes: int = MAX_INDEX_BYTES,
) -> DataFrame:
    """Return each row as a `document` struct, with its `leaks` sorted by `item_id`.

    `items` has an integer `item_id`, a `question` and an `answer`. Each leak has the best passage's `score`, plus
    `question_overlap` and `answer_overlap`, which are null if that part is null or empty. Items are deduplicated,
    and those shorter than one n-gram are ignored as inconclusive. Null or empty text has no leaks.

    Items are hash-partitioned into indexes of about `max_index_bytes` of text. Each index takes one pass over the
    documents, which are never shuffled.
    """
    parts = [text_or_empty(name).alias(name) for name in ("question", "answer")]
    items = materialize(items.select(F.col("item_id").cast("long"), *parts).distinct())
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat("question", "answer")))).first()[0] or 0
    )
    n_passes = math.ceil(total_bytes / max_index_bytes)
    result_df = documents.select(
        F.struct("*").alias("document"), F.array().cast(LEAKS_SCHEMA).alias("leaks")
    )
    for pass_idx in range(n_passes):
        new_leaks = _build_leaks_column(
            items.filter(
                F.pmod(F.xxhash64(*items.columns), F.lit(n_passes)) == pass_idx
            ),
            criteria,
        )
        result_df = (materialize(result_df) if pass_idx else result_df).withColumn(
            "leaks", F.concat("leaks", new_leaks)
        )
    return result_df.withColumn("leaks", F.sort_array("leaks"))


def drop_contaminated(
    documents: DataFrame, items: DataFrame, criteria: LeakCriteria = LeakCriteria()
) -> DataFrame:
    """Return the rows that have no leaks, preserving all columns."""
    return (
        find_leaks(documents, items, criteria)
        .filter(F.size("leaks") == 0)
        .select("document.*")
    )
