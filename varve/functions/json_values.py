"""Strictly typed access to loosely typed JSON.

Spark's typed JSON readers coerce values (5 becomes the string '5') and accept only one representation
per type. This module parses fields as variants and validates each separately, so a field of the wrong
JSON type becomes null without affecting the rest of the record.

A declared schema is a nested dict that maps each field name to one of the readers below.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from varve.functions.text import parse_integer

type Declared = dict[str, Declared | Callable[[Column], Column]]


def kind(value: Column) -> Column:
    """Return the type name: 'struct', 'array', 'boolean', 'bigint', 'double' or 'string'; null for a JSON null."""
    type_name = F.schema_of_variant(value)
    return (
        F.when(type_name.startswith("OBJECT"), "struct")
        .when(type_name.startswith("ARRAY"), "array")
        .when(type_name.startswith("DECIMAL"), "double")
        .when(type_name != "VOID", F.lower(type_name))
    )


def _cast_if_type_in(value: Column, allowed_types: list[str], data_type: str) -> Column:
    return F.when(
        F.substring_index(F.schema_of_variant(value), "(", 1).isin(allowed_types),
        value.try_cast(data_type),
    )


def text(value: Column) -> Column:
    return _cast_if_type_in(value, ["STRING"], "string")


def integer(value: Column) -> Column:
    """Read a 32-bit integer written without a fraction or exponent."""
    return _cast_if_type_in(value, ["BIGINT"], "int")


def number(value: Column) -> Column:
    return _cast_if_type_in(value, ["BIGINT", "DECIMAL", "DOUBLE"], "double")


def flag(value: Column) -> Column:
    """Read a boolean written as true/false or as 1/0."""
    return F.get(
        F.lit([False, True]), _cast_if_type_in(value, ["BOOLEAN", "BIGINT"], "int")
    )


def text_or_integer(value: Column) -> Column:
    """Read a string as is, or cast an integer to a string."""
    # Integers beyond 64 bits are stored as decimals with precision 19 or more and scale 0.
    type_pattern = r"\A(STRING|BIGINT|DECIMAL\((19|[23][0-9]),0\))\z"
    return F.when(
        F.schema_of_variant(value).rlike(type_pattern), value.try_cast("string")
    )


def integer_or_digits(value: Column) -> Column:
    """Read a 64-bit integer written as a number or as a string of digits."""
    return F.coalesce(
        _cast_if_type_in(value, ["BIGINT"], "bigint"),
        parse_integer(text(value), "bigint"),
    )


def reader_schema(declared: Declared) -> StructType:
    """Build the parsing schema: the declared structure with a variant for each leaf field."""
    return StructType(
        [
            StructField(
                name, reader_schema(spec) if isinstance(spec, dict) else VariantType()
            )
            for name, spec in declared.items()
        ]
    )


def cast_to_declared_types(
    parsed: Column, declared: Declared | Callable[[Column], Column]
) -> Column:
    """Cast a value parsed with `reader_schema` to its declared types. A missing object stays null."""
    if not isinstance(declared, dict):
        return declared(parsed)
    fields = (
        cast_to_declared_types(parsed[name], spec).alias(name)
        for name, spec in declared.items()
    )
    return F.when(parsed.isNotNull(), F.struct(*fields))
