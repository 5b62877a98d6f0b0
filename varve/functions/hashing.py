"""SHA-256 row hashes for change detection, and deterministic pseudo-random numbers."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
    TimestampType,
)

type RowHash = Callable[[Sequence[StructField]], Column]


def concat_with_pipes(columns: Sequence[Column]) -> Column:
    """Concatenate the non-null values as strings, delimited by '|' without escaping."""
    return F.concat_ws("|", *(column.cast("string") for column in columns))


def plain_hash(fields: Sequence[StructField]) -> Column:
    """Return the SHA-256 hash of the fields concatenated by `concat_with_pipes`.

    Easy to reproduce in other systems, but does not detect a null or a '|' shifting to an adjacent column.
    """
    return F.sha2(concat_with_pipes([F.col(field.name) for field in fields]), 256)


def exact_hash(fields: Sequence[StructField]) -> Column:
    """Hash the fields with an unambiguous encoding: nulls keep their position and strings are length-prefixed."""
    return F.sha2(
        F.concat_ws(
            "|", *(F.coalesce(_encode_for_hash(field), F.lit("")) for field in fields)
        ),
        256,
    )


def deterministic_uniform(seed: int, salt: str, *key_columns: Column | str) -> Column:
    """Return a pseudo-random number in [0, 1) derived from the seed, salt and key columns.

    Unlike `rand`, the result is stable across row order, partitioning and task retries.
    Different salts produce independent values.
    """
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(salt), F.lit(seed), *key_columns), 11
    ) / float(2**53)


def _encode_for_hash(field: StructField) -> Column:
    value = F.col(field.name)
    match field.dataType:
        case StringType() | BinaryType():
            return F.concat(
                F.octet_length(value).cast("string"), F.lit(":"), value.cast("string")
            )
        case FloatType() | DoubleType():
            # Use hex because decimal formatting differs between Java versions. Adding zero normalizes -0.0 to 0.0.
            return F.when(value.isNotNull(), F.format_string("%a", value + 0.0))
        case TimestampType():
            return F.unix_micros(value).cast("string")
        case AtomicType():
            return value.cast("string")
    raise TypeError(f"cannot hash the nested column {field.name}; flatten it first")
