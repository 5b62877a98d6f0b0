"""Toxicity scoring with weak supervision.

1. Each lexicon and pattern yields three labeling functions (voters): any hit, multiple hits, and high hit density.
   Labelled documents, if available, are mined for additional lexicons in the corpus's own languages.
2. A generative label model learns the voters' accuracies and correlations from their votes on all documents.
3. A logistic regression is trained on the posterior labels, with terms mined from those labels as extra features.
   This lets the classifier detect abuse that no voter covers.

Scores depend only on the text.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.llm.batches import apply_text_udf
from varve.llm.corpus import document_key
from varve.llm.label_model import LabelModel, Posterior, pair_counts
from varve.llm.toxic_signals import (
    LEXICONS,
    PATTERNS,
    Lexicons,
    SignalCounter,
    build_lexicons_by_lift,
    mine_terms,
)
from varve.session import materialize

THRESHOLD = 0.5
MAX_TRAINING_ROWS = 30_000

# Maximum distinct vote patterns to collect to the driver. Above this, each label model iteration runs as a Spark job.
MAX_COLLECTED_PATTERNS = 50_000

LABELING_FUNCTION_KINDS = ("once", "repeatedly", "densely")
HIT_DENSITY_THRESHOLD = 0.008

# Number of top-ranked terms that get their own weight in addition to their lexicon's.
INDIVIDUALLY_WEIGHTED_TERMS = 64
REGULARIZATION = 1e-4

# Log odds assigned to every text when there is no training data.
UNTRAINED_LOG_ODDS = -3.0


def _build_label_matrix(counter: SignalCounter, texts: pa.StringArray) -> np.ndarray:
    hits, density = counter.count(texts)
    return np.stack(
        [hits >= 1, hits >= 2, density >= HIT_DENSITY_THRESHOLD], axis=2
    ).reshape(len(texts), -1)


def _extract_features(counter: SignalCounter, texts: pa.StringArray) -> np.ndarray:
    """Return each signal's hit count and density, saturated with tanh because further hits add little information."""
    hits, density = counter.count(texts)
    return np.hstack(
        [np.tanh(hits / 2), np.tanh(density / (2 * HIT_DENSITY_THRESHOLD))]
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier and the label model that supplied its labels. `voters` names the labeling functions."""

    voters: list[str]
    label_model: LabelModel
    counter: SignalCounter
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str = "text") -> Column:
        """Return the document-level toxicity probability. Null or empty text is scored as having no hits."""
        counter = self.counter
        weights = self.weights
        intercept = self.intercept

        def predict_proba(texts: pa.StringArray) -> pa.Array:
            log_odds = (_extract_features(counter, texts) * weights).sum(
                axis=1
            ) + intercept
            return pa.array((1 + np.tanh(log_odds / 2)) / 2)

        return apply_text_udf(predict_proba, "double", text)

    def voter_report(self) -> list[tuple[str, float, str | None]]:
        """Return each voter's name, estimated precision and parent (the voter it depends on most)."""
        parents = [
            self.voters[parent] if parent >= 0 else None
            for parent in self.label_model.parents
        ]
        return [
            (name, self.label_model.precision(i), parents[i])
            for i, name in enumerate(self.voters)
        ]


def fit(
    documents: DataFrame,
    labels: DataFrame | None = None,
    lexicons: Lexicons = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Fit a model on a corpus, with optional `labels` (`doc_id`, `toxic` as 0 or 1) for any subset of it.

    Labels and classifier training documents are each sampled by hash, up to `max_training_rows`. Votes are
    counted on all documents. Null labels are ignored, and conflicting labels resolve to toxic.
    """
    documents = documents.select(
        "doc_id", "text", F.xxhash64(document_key()).alias("draw")
    )
    if labels is None:
        documents = documents.withColumn("toxic", F.lit(None).cast("boolean"))
    else:
        known_labels = (
            labels.dropna(subset=["doc_id", "toxic"])
            .groupBy("doc_id")
            .agg((F.max("toxic") > 0).alias("toxic"))
        )
        known_labels = materialize(
            known_labels.orderBy(F.xxhash64("doc_id")).limit(max_training_rows)
        )
        documents = documents.join(F.broadcast(known_labels), "doc_id", "left")
        lexicons = {
            **lexicons,
            **build_lexicons_by_lift("labelled", mine_terms(documents)),
        }
    lexicons = {
        **lexicons,
        "any_lexicon": [term for lexicon in lexicons.values() for term in lexicon],
    }

    voters = [
        f"{signal}_{kind}"
        for signal in (*lexicons, *patterns)
        for kind in LABELING_FUNCTION_KINDS
    ]
    labeling_counter = SignalCounter(lexicons, patterns.values())
    votes = apply_text_udf(
        lambda texts: _matrix_to_list_array(
            _build_label_matrix(labeling_counter, texts)
        ),
        "array<boolean>",
    )
    votes_df = materialize(documents.select("draw", "toxic", votes.alias("votes")))
    seed_indices = [
        voters.index(f"any_lexicon_{kind}") for kind in ("repeatedly", "densely")
    ]
    label_model = fit_label_model(
        votes_df,
        len(voters),
        lambda votes: 0.001 + 0.99 * votes[:, seed_indices].mean(axis=1),
    )

    hash_cutoff = (
        votes_df.select("draw")
        .distinct()
        .orderBy("draw")
        .limit(max_training_rows)
        .agg(F.max("draw"))
        .first()[0]
    )
    if hash_cutoff is None:
        return ToxicityModel(
            voters, label_model, labeling_counter, np.zeros(1), UNTRAINED_LOG_ODDS
        )
    posterior = apply_text_udf(
        lambda texts: pa.array(
            label_model.posterior(_build_label_matrix(labeling_counter, texts))
        ),
        "double",
    )
    train_df = documents.filter(F.col("draw") <= hash_cutoff).distinct()
    train_df = materialize(
        train_df.select(
            "text",
            F.coalesce(F.col("toxic").cast("double"), posterior).alias("posterior"),
        )
    )

    terms = mine_terms(train_df.withColumn("toxic", F.col("posterior") >= THRESHOLD))
    single_term_lexicons = {
        f"term {term}": [term] for term, _ in terms[:INDIVIDUALLY_WEIGHTED_TERMS]
    }
    feature_counter = SignalCounter(
        lexicons | build_lexicons_by_lift("inferred", terms) | single_term_lexicons,
        patterns.values(),
    )
    return ToxicityModel(
        voters,
        label_model,
        feature_counter,
        *_fit_classifier(train_df, feature_counter),
    )


def fit_label_model(
    ballots: DataFrame, n_voters: int, first_guess: Posterior
) -> LabelModel:
    """Fit the label model on `votes` and a nullable `toxic` label. Only the count of each distinct row is needed."""
    pattern_counts_df = materialize(
        ballots.groupBy("votes", F.col("toxic").cast("double")).count()
    )

    def to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, ...]:
        votes = (
            table["votes"]
            .combine_chunks()
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, n_voters)
        )
        return votes, table["count"].to_numpy(), table["toxic"].to_numpy()

    def count_pairs_distributed(posterior: Posterior) -> np.ndarray:
        def count_partition_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts = pair_counts(
                    *to_numpy_arrays(pa.table(batch)), posterior
                ).ravel()
                yield pa.record_batch({"cell": np.arange(len(counts)), "cases": counts})

        cell_totals = (
            pattern_counts_df.mapInArrow(
                count_partition_pairs, "cell long, cases double"
            )
            .groupBy("cell")
            .sum("cases")
            .toArrow()
        )
        return (
            cell_totals.sort_by("cell")["sum(cases)"]
            .to_numpy()
            .reshape(2, n_voters, n_voters, 2, 2)
        )

    fits_on_driver = pattern_counts_df.count() <= MAX_COLLECTED_PATTERNS
    return LabelModel.fit(
        (
            partial(pair_counts, *to_numpy_arrays(pattern_counts_df.toArrow()))
            if fits_on_driver
            else count_pairs_distributed
        ),
        first_guess,
    )


def _fit_classifier(
    train_df: DataFrame, counter: SignalCounter
) -> tuple[np.ndarray, float]:
    """Minimize the expected log loss by training on each text as both toxic and clean, weighted by its posterior."""
    features = apply_text_udf(
        lambda texts: _matrix_to_list_array(_extract_features(counter, texts)),
        "array<double>",
    )
    weights = F.array(F.sum(1 - F.col("posterior")), F.sum("posterior"))
    weighted_df = train_df.groupBy(features.alias("features")).agg(
        weights.alias("weights")
    )
    weighted_df = materialize(
        weighted_df.select("features", F.posexplode("weights").alias("label", "weight"))
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=REGULARIZATION, standardization=False, tol=1e-5
    )
    model = estimator.fit(
        weighted_df.withColumn("features", array_to_vector("features"))
    )
    return model.coefficients.toArray(), model.intercept


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below `threshold`, preserving all columns."""
    return documents.filter(model.score() < threshold)
