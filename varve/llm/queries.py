"""Queries that run each corpus operator on a full source table, summarizing large outputs as counts and digests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.llm import (
    bpe,
    decontamination,
    line_dedup,
    pii,
    secret_scan,
    simhash,
    token_files,
    toxicity,
    vector_search,
)
from varve.llm.corpus import document_key, read_documents, read_table
from varve.llm.pii_candidates import CONCLUSIVE_KINDS, KINDS
from varve.llm.pii_examples import generate_synthetic_examples
from varve.llm.ppm import PpmModel
from varve.llm.tokenizer import get_tokenizer_path
from varve.llm.unigrams import UnigramModel
from varve.session import new_scratch_dir

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items, and maximum score and overlaps."""
    items = decontamination.split_completion_items(
        read_table(spark, source_dir, "benchmark")
    )
    return decontamination.find_leaks(
        read_documents(spark, source_dir).select("doc_id", "text"), items
    ).select(
        "document.doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        *(
            F.array_max(f"leaks.{name}").alias(name)
            for name in ("score", "question_overlap", "answer_overlap")
        ),
    )


def bpe_round_trip(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_documents(spark, source_dir),
        get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        decoded=True,
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(read_documents(spark, source_dir))
    return clusters.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def token_file_read_back(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as packed token ids, then read back each document's offset, length and checksum."""
    output_dir = new_scratch_dir(spark, "tokens")
    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    token_files.write_tokens(
        read_table(spark, source_dir, "documents"), output_dir, tokenizer_path, end_id=0
    )
    tokens = token_files.read_tokens(spark, output_dir)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` modulo `n_folds` equals `fold`. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the training labels for the toxicity model, holding out one fifth for evaluation."""
    return read_table(spark, source_dir, "labels").filter(~_in_fold(0, 5))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out from training."""
    documents = read_documents(spark, source_dir)
    model = toxicity.fit(documents, training_labels(spark, source_dir))
    scored = documents.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine similarity for each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, source_dir, "embeddings")
    return vector_search.find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's line count, number of boilerplate lines dropped, and a digest of the remaining text."""
    return line_dedup.dedup_lines(
        read_documents(spark, source_dir).select("doc_id", "text")
    ).select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and a unigram baseline, both trained on 6/7 of the corpus."""
    documents = read_documents(spark, source_dir).select(
        document_key().alias("key"), _in_fold(2, 7).alias("held_out"), "text"
    )
    train_documents = documents.filter(~F.col("held_out"))
    unigram_model = UnigramModel.fit(train_documents)
    baseline = (
        unigram_model.score(documents)
        .withColumnRenamed("score", "base_score")
        .dropDuplicates(["document"])
    )
    return (
        PpmModel.fit(train_documents)
        .score(documents)
        .join(baseline, "document")
        .select(
            "document.key.doc_id",
            "document.held_out",
            "n_tokens",
            "n_known",
            F.lit(unigram_model.n_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
            "bits_per_symbol",
        )
    )


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the PII in each document: counts and a digest of the conclusive spans, plus a list of all spans."""
    detections = pii.find_personal_data(
        read_documents(spark, source_dir), pii.fit(generate_synthetic_examples(spark))
    )
    conclusive = F.filter("spans", lambda span: span["conclusive"])
    return detections.select(
        "document.doc_id",
        *_span_summary_columns(F.col("spans"), KINDS, conclusive, CONCLUSIVE_KINDS),
    )


def secret_findings(
    spark: SparkSession, source_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Summarize the secrets in each document. Reruns with the same `ledger_dir` scan only new texts."""
    ledger = secret_scan.SecretLedger(
        spark, ledger_dir or new_scratch_dir(spark, "secret-ledger")
    )
    scanned = ledger.scan(read_documents(spark, source_dir).select("doc_id", "text"))
    kinds, base_kinds = (
        [rule.kind for rule in rules]
        for rules in (secret_scan.RULES, secret_scan.BASE_RULES)
    )
    base_findings = F.filter(
        "findings", lambda finding: finding["kind"].isin(base_kinds)
    )
    return scanned.select(
        "place.doc_id",
        *_span_summary_columns(F.col("findings"), kinds, base_findings, base_kinds),
    )


def _span_summary_columns(
    spans: Column, kinds: Sequence[str], base_spans: Column, base_kinds: Sequence[str]
) -> list[Column]:
    """Build columns for the base span count per kind, a digest of the base spans, and a list of all spans."""

    def format_spans(span_array: Column) -> Column:
        def to_sortable_struct(span: Column) -> Column:
            rank = F.array_position(F.lit(list(kinds)), span["kind"])
            return F.struct(
                span["start"],
                rank,
                F.concat_ws(":", span["kind"], span["start"], span["end"]).alias("s"),
            )

        return F.array_join(
            F.sort_array(F.transform(span_array, to_sortable_struct))["s"], ","
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_spans, base_kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
