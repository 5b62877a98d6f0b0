"""A word unigram model with add-one smoothing, used as a baseline for evaluating language models."""

from dataclasses import dataclass
from math import log10

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm.counts import MAX_HEAD_KEYS, count_keys, most_frequent, sum_values
from varve.llm.words import spaced_words
from varve.session import materialize

# Longer words are always looked up with a join, which bounds the broadcast size in bytes as well as in rows.
MAX_HEAD_WORD_BYTES = 64


@dataclass(frozen=True)
class UnigramModel:
    """Word frequencies (`key`, `count`) and corpus totals. The totals include an end-of-text token for each text."""

    words: DataFrame
    n_texts: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(cls, documents: DataFrame) -> "UnigramModel":
        word_counts_df = materialize(count_keys(documents, spaced_words, "string"))
        n_texts = documents.count()
        n_words, n_distinct = word_counts_df.agg(
            F.zeroifnull(F.sum("count")), F.count("*")
        ).first()
        return cls(
            word_counts_df, n_texts, n_words + n_texts, n_distinct + (n_texts > 0)
        )

    def score(
        self, documents: DataFrame, max_head_keys: int = MAX_HEAD_KEYS
    ) -> DataFrame:
        """Return `document` (a struct of all columns except the text), `n_tokens`, `n_known` and `score` per row.

        `score` is the log10 probability. Null or blank text is scored as just the end-of-text token.
        """
        log_counts_df = self.words.withColumn("value", F.log10(F.col("count") + 1))
        frequent_words = most_frequent(
            log_counts_df.filter(F.octet_length("key") <= MAX_HEAD_WORD_BYTES),
            max_head_keys,
        )
        totals_df = sum_values(
            documents,
            spaced_words,
            frequent_words,
            lambda df: df.join(log_counts_df, "key", "left"),
        )
        n_tokens = F.col("n_keys") + 1
        score = (
            F.col("total")
            + log10(self.n_texts + 1)
            - n_tokens * log10(self.n_tokens + self.n_distinct + 1)
        )
        n_known = F.col("n_valued") + int(self.n_texts > 0)
        return totals_df.select(
            "document",
            n_tokens.alias("n_tokens"),
            n_known.alias("n_known"),
            score.alias("score"),
        )
