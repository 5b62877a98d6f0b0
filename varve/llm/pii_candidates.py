"""High-recall PII candidate generation and feature extraction for the span classifier."""

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varve.llm.spans import select_by_index, find_matches

CONTEXT_CHARS = 40


def extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(digits: Column) -> Column:
    """Compute the Luhn checksum (mod 10) of a digit string. A valid card number returns 0."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    return (
        F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weight_digit),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def iban_remainder(iban: Column) -> Column:
    """Compute the mod-97 checksum after moving the first four characters to the end. A valid IBAN returns 1."""
    compact = F.replace(iban, F.lit(" "))

    def step(remainder: Column, character: Column) -> Column:
        value = F.instr(F.lit(string.digits + string.ascii_uppercase), character) - 1
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(
        F.split(F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4))), ""),
        F.lit(0),
        step,
    )


def _is_valid_ipv4(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_valid_card_number(value: Column) -> Column:
    return F.length(extract_digits(value)).between(14, 19) & (
        luhn_remainder(extract_digits(value)) == 0
    )


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates `kind` candidates from `regex` matches, using the cheaper `trigger` regex to prefilter texts.

    `check` validates the format. If the generator is `conclusive`, a valid match is PII regardless of context.
    """

    kind: str
    regex: str
    trigger: str = "[0-9]"
    check: Callable[[Column], Column] = lambda value: F.lit(False)
    conclusive: bool = False


# To keep matching linear-time, quantifiers are possessive or bounded and character runs match only from their start.
GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: F.lit(True),
        conclusive=True,
    ),
    CandidateGenerator(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        check=_is_valid_ipv4,
        conclusive=True,
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        check=_is_valid_card_number,
        conclusive=True,
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        check=lambda value: F.length(extract_digits(value)).between(10, 15),
        conclusive=True,
    ),
    CandidateGenerator(
        "phone", r"(?<![\w+])\(?[0-9]{2,5}\)?(?:[ ./-]?[0-9]{2,4}){2,4}(?![0-9])"
    ),
    CandidateGenerator(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        r"[\[(]at[\])]",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        check=lambda value: value.contains("::")
        | (F.regexp_count(value, F.lit(":")) == 7),
    ),
    CandidateGenerator(
        "national_id",
        r"(?<![0-9-])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9-])",
        check=lambda value: extract_digits(value).rlike(
            "^(?!000|666|9)...(?!00)..(?!0000)"
        ),
    ),
    CandidateGenerator(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        check=lambda value: iban_remainder(value) == 1,
    ),
    CandidateGenerator(
        "birth_date",
        r"(?<![0-9.])(?:[0-9]{1,2}[./-][0-9]{1,2}[./-](?:19|20)[0-9]{2}|(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2})(?![0-9])",
    ),
    CandidateGenerator(
        "address",
        r"\b[0-9]{1,5} (?:\p{Lu}\p{Ll}{1,20} ){1,3}(?:Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Way)\b",
    ),
)

KINDS = list(dict.fromkeys(generator.kind for generator in GENERATORS))
CONCLUSIVE_KINDS = [generator.kind for generator in GENERATORS if generator.conclusive]

# Keywords that typically precede each kind of PII.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|write|contact|reach",
    "ip": "ip|ipv6|host|client|logged|login|connected",
    "card": "card|visa|mastercard|amex|credit|debit|paid",
    "phone": "phone|tel|telephone|call|mobile|cell|fax|text|reach",
    "national_id": "ssn|social|security|taxpayer|national|insurance",
    "iban": "iban|account|bank|transfer|wire",
    "birth_date": "born|birth|birthday|dob",
    "address": "lives?|address|home|ship|deliver|resides?",
}

# Preceding keywords and trailing units that suggest a number is not PII.
NON_PII_KEYWORDS = "order|invoice|isbn|serial|version|build|tracking|ticket|part|item|total|price|published|updated|at"
UNITS = "usd|eur|dollars|euros|km|kg|bytes|people|units|views|am|pm|utc"


def _feature_columns() -> dict[str, Column]:
    value = F.col("value")
    left_context = F.lower("before")
    right_context = F.lower("after")

    def count_matches(regex: str) -> Column:
        return F.regexp_count(value, F.lit(regex))

    def keyword_distance(keywords: str) -> Column:
        """Return the character distance from the nearest preceding keyword to the span, or CONTEXT_CHARS if none."""
        parts = F.split(left_context, rf"\b(?:{keywords})\b")
        return F.when(F.size(parts) > 1, F.length(F.element_at(parts, -1))).otherwise(
            CONTEXT_CHARS
        )

    return {
        **{f"is_{kind}": F.col("kind") == kind for kind in KINDS},
        "passes_check": F.col("checked"),
        "chars": F.length(value),
        "digits": F.length(extract_digits(value)),
        "digit_groups": count_matches("[0-9]+"),
        "letters": count_matches("[A-Za-z]"),
        "separators": count_matches("[ ./:-]"),
        "brackets": count_matches(r"[(\[]"),
        "first_group_digits": F.length(F.regexp_extract(value, "[0-9]+", 0)),
        "joined_before": left_context.rlike(r"(?:[\p{L}0-9$€£#]|[0-9)][ .,/:-])\z"),
        "joined_after": right_context.rlike(r"\A(?:[\p{L}0-9]|[ .,/:-][0-9])"),
        "cue_distance": select_by_index(
            "pattern",
            [
                keyword_distance(CONTEXT_KEYWORDS[generator.kind])
                for generator in GENERATORS
            ],
        ),
        "impersonal_distance": keyword_distance(NON_PII_KEYWORDS),
        "person_distance": keyword_distance("my|me|i|his|her|their|your|our"),
        "unit_after": right_context.rlike(rf"\A ?(?:{UNITS})\b"),
    }


def generate_candidates(texts: DataFrame) -> DataFrame:
    """Generate candidate spans from a DataFrame with `key` and `text` columns.

    Returns `key`, `kind`, `start`, `end`, `conclusive` and `features`. Spans from the same generator never overlap,
    but spans from different generators often do.
    """
    triggers = list(dict.fromkeys(generator.trigger for generator in GENERATORS))
    flagged = texts.withColumns(
        {f"trigger_{n}": F.col("text").rlike(regex) for n, regex in enumerate(triggers)}
    )
    patterns = [
        (generator.regex, F.col(f"trigger_{triggers.index(generator.trigger)}"))
        for generator in GENERATORS
    ]
    matches = find_matches(flagged, patterns, CONTEXT_CHARS).withColumns(
        {
            "kind": select_by_index(
                "pattern", [generator.kind for generator in GENERATORS]
            ),
            "checked": select_by_index(
                "pattern", [generator.check(F.col("value")) for generator in GENERATORS]
            ),
        }
    )
    conclusive = F.col("checked") & select_by_index(
        "pattern", [generator.conclusive for generator in GENERATORS]
    )
    features = F.array(
        *(feature.cast("double") for feature in _feature_columns().values())
    )
    return matches.select(
        "key",
        "kind",
        "start",
        "end",
        conclusive.alias("conclusive"),
        features.alias("features"),
    )
