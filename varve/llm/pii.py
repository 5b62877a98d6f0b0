"""PII detection and redaction using gradient-boosted trees over candidate spans. No Python runs on the executors.

Generators produce candidate spans, which may overlap. The trees, compiled to a single SQL expression, score each
span on format and context features. A holdout set is used to calibrate the margin to a probability and to choose
a threshold per PII kind that meets the target precision. Spans with a conclusive format are always selected.
"""

import itertools
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.llm.corpus import document_key, wrap_with_key, text_or_empty
from varve.llm.pii_candidates import KINDS, generate_candidates
from varve.llm.spans import redact
from varve.session import materialize

NUM_TREES = 20
MAX_DEPTH = 5
LEARNING_RATE = 0.3
TARGET_PRECISION = 0.95
MAX_TRAINING_CANDIDATES = 200_000

# Hold out one in every HOLDOUT_MODULUS examples for calibration.
HOLDOUT_MODULUS = 4

# Threshold floor: a span must be more likely PII than not, regardless of its kind's overall precision.
MIN_THRESHOLD = 0.5


@dataclass(frozen=True)
class SpanModel:
    """Span classifier: a SQL margin expression over `features`, its logistic calibration and per-kind thresholds."""

    margin_sql: str
    slope: float
    intercept: float
    thresholds: dict[str, float]

    def probability(self) -> Column:
        return 1 / (1 + F.exp(-(self.slope * F.expr(self.margin_sql) + self.intercept)))

    def threshold(self) -> Column:
        """Return the threshold for a candidate's kind, or infinity if that kind never met the target precision."""
        return F.lit([self.thresholds.get(kind, math.inf) for kind in KINDS])[
            _kind_rank(F.col("kind")) - 1
        ]


def _kind_rank(kind: Column) -> Column:
    return F.array_position(F.lit(KINDS), kind)


def _margin_sql(model: GBTClassificationModel) -> str:
    """Compile the weighted sum of the trees to a SQL expression.

    Parses each tree's debug string, which lists nodes depth-first as If, Else and Predict lines.
    """

    def parse_subtree(lines: Iterator[str]) -> str:
        line = next(lines).strip()
        if line.startswith("Predict:"):
            return f"{float(line.removeprefix('Predict:'))!r}D"
        feature, threshold = re.fullmatch(
            r"If \(feature (\d+) <= (\S+)\)", line
        ).groups()
        left = parse_subtree(lines)
        _ = next(lines)
        right = parse_subtree(lines)
        return f"IF(features[{feature}] <= {threshold}D, {left}, {right})"

    trees = (
        parse_subtree(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees
    )
    return " + ".join(
        f"{weight!r}D * {tree}" for weight, tree in zip(model.treeWeights, trees)
    )


def _labelled_candidates(examples: DataFrame, max_candidates: int) -> DataFrame:
    """Sample non-conclusive candidates, labelled positive if they cover an annotated span of the same kind."""
    texts = materialize(
        examples.select(
            document_key().alias("key"), text_or_empty().alias("text"), "spans"
        )
    )

    def is_covered(span: Column) -> Column:
        return (
            (span["kind"] == F.col("kind"))
            & (F.col("start") <= span["start"])
            & (span["end"] <= F.col("end"))
        )

    candidates = (
        generate_candidates(texts.drop("spans"))
        .join(texts.drop("text"), "key")
        .select(
            "kind",
            "features",
            "conclusive",
            F.coalesce(F.exists("spans", is_covered), F.lit(False))
            .cast("double")
            .alias("label"),
            (F.pmod(F.xxhash64("key"), F.lit(HOLDOUT_MODULUS)) == 0).alias("held_out"),
            F.xxhash64("key", "kind", "start", "end").alias("draw"),
        )
    )
    return materialize(candidates.orderBy("draw").limit(max_candidates)).filter(
        ~F.col("conclusive")
    )


def _select_thresholds(holdout: DataFrame, target_precision: float) -> dict[str, float]:
    """Select a `probability` threshold for each kind that meets `target_precision` on the holdout set."""
    counts = holdout.groupBy("kind", "probability").agg(
        F.sum("label").alias("right"), F.count("*").alias("all")
    )
    thresholds = {}
    for kind, rows in itertools.groupby(
        sorted(counts.collect(), reverse=True), lambda row: row.kind
    ):
        rows, true_positives, predicted_positives = list(rows), 0, 0
        for row, next_probability in zip(
            rows, [*(row.probability for row in rows[1:]), 0.0]
        ):
            true_positives = true_positives + row.right
            predicted_positives = predicted_positives + row.all
            if true_positives >= target_precision * predicted_positives:
                thresholds[kind] = max(
                    (row.probability + next_probability) / 2, MIN_THRESHOLD
                )
    return thresholds


def fit(
    examples: DataFrame,
    target_precision: float = TARGET_PRECISION,
    max_candidates: int = MAX_TRAINING_CANDIDATES,
) -> SpanModel:
    """Train a span classifier on documents with all their PII annotated in `spans` (`kind`, `start`, `end`).

    At most `max_candidates` candidates are used, sampled by hash. If there are too few for both training and
    calibration, the returned model selects only conclusive spans.
    """
    candidates = _labelled_candidates(examples, max_candidates)
    if candidates.select("held_out", "label").distinct().count() < 4:
        return SpanModel("0D", 0.0, 0.0, {})
    train = candidates.filter(~F.col("held_out"))
    holdout = candidates.filter("held_out")
    booster = GBTClassifier(
        maxIter=NUM_TREES,
        maxDepth=MAX_DEPTH,
        stepSize=LEARNING_RATE,
        minInstancesPerNode=5,
        seed=42,
    )
    margin_sql = _margin_sql(
        booster.fit(
            train.select("label", array_to_vector("features").alias("features"))
        )
    )
    margins = holdout.select(
        "label", array_to_vector(F.array(F.expr(margin_sql))).alias("features")
    )
    calibration = LogisticRegression(regParam=1e-3).fit(margins)
    slope = float(calibration.coefficients[0])
    intercept = calibration.intercept
    probability = SpanModel(margin_sql, slope, intercept, {}).probability()
    thresholds = _select_thresholds(
        holdout.withColumn("probability", probability), target_precision
    )
    return SpanModel(margin_sql, slope, intercept, thresholds)


def _select_spans(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Return the detected `spans` and their non-nested subset, `outermost`, for each document `key` with PII."""
    # Materialize to stop Spark from inlining the feature expressions into every tree branch.
    candidates = materialize(
        generate_candidates(
            documents.select(document_key().alias("key"), text_or_empty().alias("text"))
        )
    )
    span_window = Window.partitionBy("key").orderBy(
        "start",
        F.desc("end"),
        F.desc("conclusive"),
        F.desc("probability"),
        _kind_rank(F.col("kind")),
    )
    max_prev_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct("start", "end", "kind", "conclusive", "probability")
    return (
        candidates.withColumn(
            "probability",
            F.when(F.col("conclusive"), 1.0).otherwise(model.probability()),
        )
        .filter(F.col("conclusive") | (F.col("probability") >= model.threshold()))
        .withColumn("outermost", F.col("end") > F.zeroifnull(max_prev_end))
        .filter(F.col("conclusive") | F.col("outermost"))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(span)).alias("spans"),
            F.sort_array(F.collect_list(F.when(F.col("outermost"), span))).alias(
                "outermost"
            ),
        )
    )


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Return each row as a `document` struct, excluding its text, with its sorted PII `spans`. No text is shuffled.

    Each span has `start`, `end`, `kind`, `conclusive` and `probability` (1 if conclusive). Conclusive spans are
    always returned, even if they overlap. Model-selected spans are dropped if nested in another span. Null or
    empty text has no spans, and duplicate rows get identical results.
    """
    keyed = documents.select(
        document_key().alias("key"), F.struct("*").dropFields("text").alias("document")
    )
    joined = keyed.join(_select_spans(documents, model), "key", "left")
    return joined.select("document", F.coalesce("spans", F.array()).alias("spans"))


def redact_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each span from `find_personal_data` with a placeholder such as `[EMAIL]`, preserving all columns."""
    joined = wrap_with_key(documents).join(
        _select_spans(documents, model), "key", "left"
    )
    redacted = F.col("document").withField(
        "text", redact(F.col("document.text"), F.col("outermost"))
    )
    return joined.select(redacted.alias("document")).select("document.*")
