"""Toxicity signals: curated lexicons and patterns, term mining from labelled examples, and match counting."""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm.batches import apply_text_udf, offsets_to_segment_ids
from varve.llm.counts import count_keys
from varve.llm.words import folded_words
from varve.session import materialize

# Common abusive English terms, by category. A trailing * marks a stem, which matches as a prefix.
LEXICONS = {
    "stupidity": "idiot* moron* imbecil* stupid* dumb dumbass fool dimwit halfwit brainless cretin*".split(),
    "contempt": "pathetic worthless useless loser losers clown clowns lowlife despicable coward*".split(),
    "filth": "scum scumbag* trash garbage filth* disgust* vermin parasite parasites vile".split(),
    "swearing": "fuck* shit* bullshit bitch* bastard* asshole* crap damn dickhead jerk".split(),
    "violence": "kill murder strangle stab shoot lynch slaughter".split(),
}

# Phrase patterns, in RE2 syntax.
PATTERNS = {
    "name_calling": r"(?i)\byou(?: are|'re) (?:such an?|nothing but|an? (?:complete|total|utter))\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|nobody (?:likes|wants) you)\b",
    "threat": r"(?i)\b(?:(?:kill|hurt|beat|destroy) you|(?:kill|hang) yourself|you deserve to die)\b",
    "masked_swearing": r"(?i)\b[a-z][*#@$%]{2,}[a-z]{1,4}\b",
    "shouting": r"\b[A-Z]{4,} [A-Z]{3,} [A-Z]{4,}!",
}

STEM_LENGTHS = (4, 5, 6, 7)
MAX_MINED_TERMS = 2000

# Minimum lift of a mined term: the ratio of its frequency in toxic text to its frequency in clean text.
LIKELY_LIFT = 8
STRONG_LIFT = 50
MIN_WORDS_PER_STEM = 3
MAX_TERM_CHARS = 64

Lexicons = Mapping[str, Sequence[str]]


class SignalCounter:
    """Counts matches per text for each lexicon, followed by each pattern."""

    def __init__(self, lexicons: Lexicons, patterns: Sequence[str]):
        terms = sorted({term for lexicon in lexicons.values() for term in lexicon})
        self.patterns = list(patterns)
        # One row per term, plus a trailing sentinel row for unmatched words.
        self.membership = np.zeros((len(terms) + 1, len(lexicons)), bool)
        for column, lexicon in enumerate(lexicons.values()):
            self.membership[:-1, column] = np.isin(terms, list(lexicon))
        self.words = pa.array(terms, pa.string())
        self.stems = pa.array(
            [term[:-1] if term.endswith("*") else None for term in terms], pa.string()
        )
        self.stem_lengths = sorted(
            {len(term) - 1 for term in terms if term.endswith("*")}
        )

    def count(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return hit counts and hit densities (hits per word), each of shape (texts, signals)."""
        words = folded_words(texts)
        dict_encoded = words.values.dictionary_encode()
        offsets = words.offsets.to_numpy()
        matches = [pc.index_in(dict_encoded.dictionary, self.words)]
        matches += [
            pc.index_in(
                pc.utf8_slice_codeunits(dict_encoded.dictionary, 0, n), self.stems
            )
            for n in self.stem_lengths
        ]
        term_indices = np.stack(
            [indices.fill_null(-1).to_numpy() for indices in matches]
        )
        word_ids = dict_encoded.indices.to_numpy()
        hit_positions = np.flatnonzero((term_indices >= 0).any(axis=0)[word_ids])
        unique_ids, inverse = np.unique(word_ids[hit_positions], return_inverse=True)
        word_membership = self.membership[term_indices[:, unique_ids]].any(axis=0)
        text_indices = offsets_to_segment_ids(offsets)[hit_positions]
        columns = [
            np.bincount(text_indices[in_lexicon[inverse]], minlength=len(texts))
            for in_lexicon in word_membership.T
        ]
        columns += [
            pc.count_substring_regex(texts, pattern).to_numpy()
            for pattern in self.patterns
        ]
        hits = np.stack(columns, axis=1)
        return hits, hits / np.maximum(np.diff(offsets), 1)[:, None]


def mine_terms(
    examples: DataFrame, max_terms: int = MAX_MINED_TERMS
) -> list[tuple[str, float]]:
    """Return (term, lift) for words and stems in `text` that predict `toxic`, by descending log-likelihood ratio.

    A word's toxic count is the smaller of its distinct left and right neighbour counts. This keeps duplicate
    toxic pages and shared boilerplate from inflating ordinary words. A stem must qualify without its most
    frequent word; otherwise a single insult would flag every harmless word with the same prefix.
    """
    word, words = F.col("word"), F.col("words")
    neighbours = F.arrays_zip(
        words.alias("word"),
        F.concat(F.array(F.lit("")), words).alias("left"),
        F.concat(F.slice(words, 2, F.size(words)), F.array(F.lit(""))).alias("right"),
    )
    toxic_counts = (
        examples.filter("toxic")
        .select(apply_text_udf(folded_words, "array<string>").alias("words"))
        .select(F.inline(neighbours))
        .filter(word.isNotNull())
        .groupBy("word")
        .agg(
            F.least(F.count_distinct("left"), F.count_distinct("right")).alias("toxic")
        )
    )
    clean_counts = count_keys(
        examples.filter(~F.col("toxic")), folded_words, "string"
    ).toDF("word", "clean")
    counts_df = materialize(toxic_counts.join(clean_counts, "word", "full").fillna(0))
    n_toxic, n_clean, vocab_size = counts_df.agg(
        F.sum("toxic"), F.sum("clean"), F.count("*")
    ).first()
    if not n_toxic or not n_clean:
        return []

    stems = [
        F.when(F.length(word) >= n, F.concat(F.substring(word, 1, n), F.lit("*")))
        for n in STEM_LENGTHS
    ]
    toxic_counts = F.col("toxic")
    clean_counts = F.col("clean")
    base_rate = n_toxic / (n_toxic + n_clean)
    toxic_rate = toxic_counts / (toxic_counts + clean_counts + 0.5)
    log_likelihood_ratio = toxic_counts * F.log(
        toxic_rate / base_rate
    ) + clean_counts * F.log((1 - toxic_rate) / (1 - base_rate))
    is_stem = F.col("term").endswith("*")
    support = F.sum(toxic_counts) - F.when(is_stem, F.max(toxic_counts)).otherwise(0)
    terms_df = (
        counts_df.filter(F.length(word) <= MAX_TERM_CHARS)
        .withColumn("term", F.explode(F.array_compact(F.array(word, *stems))))
        .groupBy("term")
        .agg(
            support.alias("toxic"),
            F.sum("clean").alias("clean"),
            F.count_if(toxic_counts > 0).alias("words"),
        )
        .filter((toxic_counts > 0) & (~is_stem | (words >= MIN_WORDS_PER_STEM)))
        .select(
            "term",
            (toxic_counts / n_toxic / ((clean_counts + 0.5) / n_clean)).alias("lift"),
            log_likelihood_ratio.alias("evidence"),
        )
        # Correct for multiple comparisons: the log-likelihood ratio must exceed the maximum expected by chance.
        .filter(
            (F.col("lift") >= LIKELY_LIFT) & (F.col("evidence") >= math.log(vocab_size))
        )
    )
    return [
        (row.term, row.lift)
        for row in terms_df.orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
        .collect()
    ]


def build_lexicons_by_lift(
    prefix: str, terms: Sequence[tuple[str, float]]
) -> dict[str, list[str]]:
    """Group mined terms into up to four lexicons by lift tier (strong or likely) and type (words or stems)."""
    lexicons: dict[str, list[str]] = {}
    for term, lift in terms:
        tier = "strong" if lift >= STRONG_LIFT else "likely"
        term_type = "stems" if term.endswith("*") else "words"
        lexicons.setdefault(f"{prefix}_{tier}_{term_type}", []).append(term)
    return lexicons
