"""Conforming DataFrames to a declared table schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from varve.functions.text import concat_matching_names


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to their declared types."""
    if df.schema.simpleString() == schema.simpleString():
        return df
    return df.select(
        *(F.col(field.name).cast(field.dataType).alias(field.name) for field in schema)
    )


def find_length_violations(max_lengths: dict[str, int]) -> Column:
    """Return the comma-separated names of string columns that exceed their maximum length, or null if none do.

    As with VARCHAR, length is measured in characters and trailing spaces are ignored.
    """
    return concat_matching_names(
        {name: F.length(F.rtrim(name)) > limit for name, limit in max_lengths.items()}
    )
