import hashlib
from datetime import datetime, timedelta, timezone
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, settings, to_tuples
from varve.functions import text
from varve.functions.dates import (
    age_category,
    timestamp_literal,
    year_month,
    year_quarter,
)
from varve.functions.hashing import exact_hash, plain_hash, deterministic_uniform


def evaluate(spark, schema, cases, expression):
    """Evaluate the expression for each test case and return a mapping of input to result."""
    inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
    return dict(
        zip(
            cases,
            (
                value
                for (value,) in to_tuples(
                    create_df(spark, schema, inputs).select(expression)
                )
            ),
        )
    )


@pytest.mark.parametrize(
    ("clean", "cases"),
    [
        (text.null_if, {"n/d": None, "N/D": "N/D", " n/d": " n/d", "": "", None: None}),
        (text.underscores_to_spaces, {"a__b_": "a  b ", None: None}),
        (text.blank_non_digits, {"A-12/3": "  12 3", "🙂٣7": "  7", None: None}),
        (
            text.fold_accents,
            {
                "Zażółć gęślą JAŹŃ": "Zazolc gesla JAZN",
                "ñáéíóúüÑÁÉÍÓÚÜ": "naeiouuNAEIOUU",
                "öç": "öç",
            },
        ),
    ],
)
def test_text_cleaning(spark, clean, cases):
    assert evaluate(spark, "value string", cases, clean("value")) == cases


def test_parse_integer_accepts_only_ascii_digits(spark):
    cases = {
        "007": 7,
        "-7": -7,
        "+7": None,
        " 7": None,
        "7\n": None,
        "٣": None,
        "7.0": None,
        str(2**63): None,
    }
    assert (
        evaluate(
            spark,
            "value string",
            cases,
            text.parse_integer(F.col("value"), "bigint", signed=True),
        )
        == cases
    )


def test_year_month_and_year_quarter_formatting(spark):
    year, period = F.col("year"), F.col("part")
    month_cases = {
        (2019, 6): "2019-06",
        (7, 12): "0007-12",
        (2019, 13): None,
        (10000, 1): None,
        (None, 1): None,
    }
    quarter_cases = {(2024, 3): "2024-3", (2024, None): None}
    assert (
        evaluate(spark, "year int, part int", month_cases, year_month(year, period))
        == month_cases
    )
    assert (
        evaluate(spark, "year int, part int", quarter_cases, year_quarter(year, period))
        == quarter_cases
    )


def test_age_category_is_relative_to_base_year(spark):
    cases = {
        2027: "Unknown",
        2025: "Recent",
        2024: "Short-term",
        2020: "Mid-term",
        2016: "Long-term",
        None: "Unknown",
    }
    assert evaluate(spark, "year int", cases, age_category(F.col("year"))) == cases
    assert (
        evaluate(
            spark, "year int", cases, age_category(F.col("year") + 4, base_year=2030)
        )
        == cases
    )


def test_timestamp_literal_ignores_session_time_zone(spark):
    timestamps = (
        datetime(1970, 1, 2),
        datetime(1970, 1, 2, 3, tzinfo=timezone(timedelta(hours=3))),
        86_400_000_000,
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        epoch_seconds = (
            spark.range(1)
            .select(*(F.unix_seconds(timestamp_literal(ts)) for ts in timestamps))
            .first()
        )
    assert set(epoch_seconds) == {86_400}


def test_plain_hash_is_reproducible_outside_spark(spark):
    df = create_df(
        spark, "a string, b boolean, c string, d string", [("ż", True, None, "")]
    )
    assert (
        df.select(plain_hash(df.schema)).first()[0]
        == hashlib.sha256("ż|true|".encode()).hexdigest()
    )


def test_exact_hash_avoids_plain_hash_collisions(spark):
    values = (None, "", "|", "a", "a|", "|a", "1:a", "0:")
    df = create_df(spark, "a string, b string, c string", product(values, repeat=3))
    exact_count, plain_count = df.agg(
        *(F.count_distinct(hash_fn(df.schema)) for hash_fn in (exact_hash, plain_hash))
    ).first()
    assert plain_count < exact_count == len(values) ** 3


def test_exact_hash_is_consistent_with_numeric_equality(spark):
    df = create_df(
        spark,
        "x double",
        [(0.0,), (-0.0,), (None,), (float("nan"),), (0.1,), (0.1 + 2e-17,)],
    )
    zero_hash, negative_zero_hash, *other_hashes = (
        value for (value,) in to_tuples(df.select(exact_hash(df.schema)))
    )
    assert zero_hash == negative_zero_hash
    assert len({zero_hash, *other_hashes}) == 5


def test_exact_hash_rejects_nested_columns(spark):
    with pytest.raises(TypeError, match="tags"):
        exact_hash(create_df(spark, "tags array<string>", []).schema)


def test_deterministic_samples_are_uniform_and_uncorrelated(spark):
    sample = deterministic_uniform(1, "a", "id")
    other_salt_sample = deterministic_uniform(1, "b", "id")
    other_seed_sample = deterministic_uniform(2, "a", "id")
    agg_exprs = (
        F.min(sample),
        F.max(sample),
        F.avg(sample),
        F.corr(sample, other_salt_sample),
        F.corr(sample, other_seed_sample),
    )
    min_value, max_value, mean, *correlations = (
        spark.range(20_000).agg(*agg_exprs).first()
    )
    assert 0 <= min_value < max_value < 1
    assert mean == pytest.approx(0.5, abs=0.01)
    assert correlations == pytest.approx([0, 0], abs=0.03)
