"""Staging transformations: deduplicate and clean each load, and add a row hash for change detection."""

from pyspark.sql import Column, DataFrame

from varve.columns import INGEST_TIME, SHA_KEY
from varve.domain.cleaning import clean_advertisements
from varve.domain.entities import ADVERTISEMENTS, PROFILES, Entity
from varve.domain.profiles import flatten_profiles, parse_valid_profiles
from varve.functions.hashing import RowHash, exact_hash
from varve.operators.keys import deduplicate_by_key


def flatten_source(entity: Entity, source_df: DataFrame) -> DataFrame:
    """Return source rows as flat, typed columns. Only the profile feed needs parsing and flattening."""
    return (
        flatten_profiles(parse_valid_profiles(source_df))
        if entity is PROFILES
        else source_df
    )


def deduplicate_per_load(entity: Entity, df: DataFrame) -> DataFrame:
    """Keep one flat row per key and load: the highest-sorting row for extracts, or the last document for feeds."""
    return deduplicate_by_key(df, [*entity.keys, INGEST_TIME], entity.position).drop(
        *entity.position
    )


def stage_rows(
    entity: Entity, df: DataFrame, row_hash: RowHash = exact_hash
) -> DataFrame:
    """Clean flat rows and hash their non-key columns, or the key columns if there are no others.

    Secret columns are hashed before being dropped, so changes to them are still detected.
    """
    cleaned_df = clean_advertisements(df) if entity is ADVERTISEMENTS else df
    return cleaned_df.withColumn(
        SHA_KEY, _compute_row_hash(entity, cleaned_df, row_hash)
    ).drop(*entity.secrets)


def recompute_row_hash(entity: Entity, staged_df: DataFrame) -> Column | None:
    """Recompute the exact hash of staged rows, or return None if it depends on dropped secret columns."""
    return (
        None
        if entity.secrets
        else _compute_row_hash(entity, staged_df.drop(SHA_KEY), exact_hash)
    )


def _compute_row_hash(
    entity: Entity, cleaned_df: DataFrame, row_hash: RowHash
) -> Column:
    excluded_columns = {*entity.keys, *entity.position, INGEST_TIME}
    hash_columns = [
        name for name in cleaned_df.columns if name not in excluded_columns
    ] or entity.keys
    return row_hash([cleaned_df.schema[name] for name in hash_columns])
