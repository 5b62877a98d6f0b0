"""Training corpus pipeline: toxicity filtering, line and near-duplicate removal, decontamination and tokenization.

Each stage consumes the output of the previous one. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.llm import bpe, decontamination, line_dedup, simhash, toxicity
from varve.llm.corpus import read_documents, read_table
from varve.llm.queries import WORD_TOKENIZER, training_labels
from varve.llm.tokenizer import get_tokenizer_path
from varve.session import materialize


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the documents and their labels, then drop the documents it flags."""
    return toxicity.drop_toxic(docs, toxicity.fit(docs, training_labels(spark, sf_dir)))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in at least ten documents and update `n_chars`. Rows without such lines are unchanged."""
    deduplicated = F.col("document").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        deduplicated = deduplicated.withField(
            "n_chars", F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    document = F.when(F.col("n_dropped") > 0, deduplicated).otherwise(F.col("document"))
    return (
        line_dedup.dedup_lines(docs)
        .select(document.alias("document"))
        .select("document.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Null and blank texts form a single cluster."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with a benchmark item."""
    items = decontamination.split_completion_items(
        read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, items)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return `doc_id`, `n_tokens`, token `ids` and the `decoded` text a model will see."""
    encoded = bpe.encode(docs, get_tokenizer_path(WORD_TOKENIZER), decoded=True)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "decoded"
    )


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
