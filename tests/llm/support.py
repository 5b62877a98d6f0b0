"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

SYLLABLES = "ka lo mi ne su ra ti po ve zu bé ñu gor fen dal".split()

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = "key document score spans leaks line hash fingerprint ids row value count blob place toxic".split()

EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " ",
        "\n",
        " \t\r\n\x0b\x0c ",
        "a",
        "A  b",
        "it's 12.5% <|endoftext|>  <|startoftext|>!'s",
    ),
    *(
        "ΟΔΟΣ İ ß e\u0301\u0323",
        "🙂🙂 漢字かな",
        "x\u00a0  y\u3000 z\u2028",
        "nul\x00byte\ufeff",
        "a\n\n\nb \n",
    ),
    "a ",
)


def generate_text(seed: int | str, n_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.choice((1, 2, 2, 3, 3))))
        for _ in range(n_words)
    )
    return " ".join(word + "." if rng.random() < 0.1 else word for word in words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, a very long text, a duplicate row, and duplicate, null and boundary ids."""
    long_text = generate_text("long", 12_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (2000, long_text),
        (2000, long_text),
        (2001, "one"),
        (2001, "other"),
    ]
    return [
        *rows,
        (None, "no id"),
        (None, None),
        (-(2**63), generate_text(1, 30)),
        (2**63 - 1, generate_text(2, 30)),
    ]


def create_documents_df(
    spark: SparkSession, rows: list[tuple], add_conflicting_columns: bool = True
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, adding `CONFLICTING_COLUMNS` by default."""
    extra_columns = (
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
        if add_conflicting_columns
        else {}
    )
    return (
        create_df(spark, "doc_id long, text string", rows)
        .coalesce(2)
        .withColumns(extra_columns)
    )


def write_table(
    output_dir: Path, name: str, schema: dict[str, pa.DataType], rows: list[tuple]
) -> str:
    table = pa.Table.from_pylist(
        [dict(zip(schema, row)) for row in rows], pa.schema(schema)
    )
    pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_documents(output_dir: Path, rows: list[tuple]) -> str:
    """Write (doc_id, text) rows to `documents.parquet`, adding `n_chars` and `CONFLICTING_COLUMNS`."""
    schema = {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()}
    schema |= dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
    full_rows = [
        (doc_id, text, len(text or ""), *["extra"] * len(CONFLICTING_COLUMNS))
        for doc_id, text in rows
    ]
    return write_table(output_dir, "documents", schema, full_rows)


def read_sample_rows(data_dir: str, scale: str = "sf0.001") -> list[tuple[int, str]]:
    table = pq.read_table(f"{data_dir}/{scale}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
