"""Text cleaning functions. All of them preserve nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_DATA = "n/d"

# Polish and Spanish accented letters and their ASCII equivalents.
ACCENTED = "ąćęłńóśźżñáéíúü"
UNACCENTED = "acelnoszznaeiuu"


def null_if(text: Column | str, placeholder: str = NO_DATA) -> Column:
    """Replace values that exactly match the placeholder with null."""
    return F.nullif(text, F.lit(placeholder))


def underscores_to_spaces(text: Column | str) -> Column:
    return F.replace(text, F.lit("_"), F.lit(" "))


def blank_non_digits(text: Column | str, replacement: str = " ") -> Column:
    """Replace each character other than an ASCII digit."""
    return F.regexp_replace(text, "[^0-9]", replacement)


def fold_accents(text: Column | str) -> Column:
    """Strip accents from upper- and lowercase Polish and Spanish letters, leaving other characters unchanged."""
    return F.translate(
        text, ACCENTED + ACCENTED.upper(), UNACCENTED + UNACCENTED.upper()
    )


def parse_integer(text: Column, data_type: str, signed: bool = False) -> Column:
    """Parse ASCII digits, allowing a leading '-' if `signed`. Return null for other input or on overflow."""
    return F.when(
        text.rlike(r"\A-?[0-9]+\z" if signed else r"\A[0-9]+\z"),
        text.try_cast(data_type),
    )


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or null if none is true."""
    return null_if(
        F.concat_ws(
            ",", *(F.when(condition, name) for name, condition in conditions.items())
        ),
        "",
    )
