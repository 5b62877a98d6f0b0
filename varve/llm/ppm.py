"""Text scoring with prediction by partial matching (PPM), using a byte-level context trie trained on the corpus.

Each byte is predicted from the longest context of up to `order` bytes in which it was observed. Backing off from
each longer context in the trie costs an escape, whose count is the number of distinct symbols in that context
(method C, Moffat 1990). After an escape, that context's symbols are excluded from the shorter one. Backing off
from the empty context gives a uniform distribution over the remaining symbols.

The trie is stored as a table. A node's key encodes its path in base 256 with a leading 1, so the key of its
context is `key >> 8`. Texts are normalized by lowercasing A-Z and collapsing runs of ASCII whitespace to one space.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.llm.batches import lengths_to_offsets
from varve.llm.counts import MAX_HEAD_KEYS, count_keys, most_frequent, sum_values
from varve.operators.joins import lookup_join
from varve.session import materialize

ORDER = 4
MAX_ORDER = 6
ALPHABET_SIZE = 256

# Sentinel bytes that never occur in UTF-8: start-of-text padding, the escape symbol and the end-of-text symbol.
START, ESCAPE, END = 0xFD, 0xFE, 0xFF


def _ngram_keys(texts: pa.StringArray, order: int) -> pa.ListArray:
    """Return each text's n-gram keys, one per symbol, encoding the symbol and its longest context."""
    normalized = [
        b" ".join(text.lower().split()) for text in texts.cast(pa.binary()).to_pylist()
    ]
    stream = b"".join(
        bytes([START] * order) + text + bytes([END]) for text in normalized
    )
    byte_windows = np.ndarray(len(stream) - order, ">u8", stream + bytes(8), strides=1)
    ngrams = byte_windows.astype(np.uint64)[
        np.frombuffer(stream, np.uint8)[order:] != START
    ]
    ngrams >>= np.uint64(8 * (7 - order))
    ngrams |= np.uint64(1 << 8 * (order + 1))
    offsets = lengths_to_offsets(np.array([len(text) + 1 for text in normalized]))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ngrams.view(np.int64))


def _suffix_key(key: Column, length: Column | int) -> Column:
    """Return the key for the last `length` bytes of the path encoded by `key`."""
    leading_one = F.call_function("shiftleft", F.lit(1).cast("long"), F.lit(8) * length)
    return key.bitwiseAND(leading_one - 1) + leading_one


def _escape_key(key: Column) -> Column:
    """Return the key of the escape symbol in a node's context."""
    return key.bitwiseAND(~0xFF) + ESCAPE


def _edge_weights(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute the log10 `weight` of each symbol and escape `key` in the trie.

    Excluding a context's symbols scales all remaining probabilities in the shorter context by the same factor. That
    factor is included in the escape weight, so a symbol's log probability is the sum of the weights on its backoff path.
    """
    key = F.col("key")
    length = F.col("length")
    count = F.col("count")
    nodes = materialize(
        ngrams.withColumn("length", F.explode(F.sequence(F.lit(1), F.lit(order + 1))))
        .groupBy(_suffix_key(key, length).alias("key"), "length")
        .agg(F.sum("count").alias("count"))
    )
    suffix_counts = nodes.select("key", count.alias("shorter_count"))
    contexts = materialize(
        lookup_join(
            nodes.withColumn("shorter", _suffix_key(key, length - 1)),
            "shorter",
            suffix_counts,
            "key",
            "left",
        )
        .groupBy(_escape_key(key).alias("key"), "length")
        .agg(
            F.count("*").alias("symbols"),
            F.sum(count + 1).alias("mass"),
            F.sum("shorter_count").alias("excluded"),
        )
    )
    masses = contexts.select("key", F.col("mass").alias("other_mass"))
    mass = F.col("other_mass")
    symbols = lookup_join(
        nodes.withColumn("context", _escape_key(key)), "context", masses, "key"
    )
    escapes = lookup_join(
        contexts.withColumn("shorter", _suffix_key(key, length - 1)),
        "shorter",
        masses,
        "key",
        "left",
    )
    exclusion_factor = F.coalesce(
        mass / (mass - F.col("excluded")),
        ALPHABET_SIZE / (ALPHABET_SIZE - F.col("symbols")),
    )
    return symbols.select("key", F.log10(count / mass).alias("weight")).unionByName(
        escapes.select(
            "key",
            F.log10(F.col("symbols") / F.col("mass") * exclusion_factor).alias(
                "weight"
            ),
        )
    )


@dataclass(frozen=True)
class PpmModel:
    """A trained PPM trie: `grams` holds the `count` per full-length n-gram `key`, and `edges` the `weight` per key."""

    order: int
    grams: DataFrame
    edges: DataFrame

    @classmethod
    def fit(cls, documents: DataFrame, order: int = ORDER) -> "PpmModel":
        """Fit the model by counting all contexts, without pruning. An empty corpus gives a uniform distribution."""
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
        ngrams = materialize(
            count_keys(documents, partial(_ngram_keys, order=order), "long")
        )
        return cls(order, ngrams, materialize(_edge_weights(ngrams, order)))

    def score(
        self, documents: DataFrame, max_head_keys: int = MAX_HEAD_KEYS
    ) -> DataFrame:
        """Return `n_symbols`, `score` and `bits_per_symbol` per row, with its non-text columns in a `document` struct.

        The score is the log10 probability of the text plus the end symbol. A null or blank text has only the end symbol.
        """
        head_log_probs = self._log_probabilities(
            most_frequent(self.grams, max_head_keys)
        )

        def join_log_probs(df: DataFrame) -> DataFrame:
            return lookup_join(
                df, "key", self._log_probabilities(df.select("key").distinct()), "key"
            )

        return sum_values(
            documents,
            partial(_ngram_keys, order=self.order),
            head_log_probs,
            join_log_probs,
        ).select(
            "document",
            F.col("n_keys").alias("n_symbols"),
            F.col("total").alias("score"),
            (-F.col("total") / F.log10(F.lit(2)) / F.col("n_keys")).alias(
                "bits_per_symbol"
            ),
        )

    def _log_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Return each distinct `key`'s log10 probability as `value`, backing off until a context contains its symbol."""
        suffixes = [
            _suffix_key(F.col("key"), length) for length in range(self.order + 1, 0, -1)
        ]
        path = F.array(
            *(edge for suffix in suffixes for edge in (suffix, _escape_key(suffix)))
        )
        steps = lookup_join(
            ngrams.select("key", F.posexplode(path).alias("step", "edge")),
            "edge",
            self.edges,
            "key",
            "left",
        )

        def get_weight(step: int) -> Column:
            return F.max(F.when(F.col("step") == step, F.col("weight")))

        log_prob = -F.log10(F.lit(ALPHABET_SIZE))
        for level in reversed(range(len(suffixes))):
            log_prob = F.coalesce(
                get_weight(2 * level),
                F.zeroifnull(get_weight(2 * level + 1)) + log_prob,
            )
        return steps.groupBy("key").agg(log_prob.alias("value"))
