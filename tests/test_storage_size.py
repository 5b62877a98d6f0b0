"""Tests for the on-disk storage overhead of the lake layers."""

from pathlib import Path

import pyarrow.parquet as pq

from tests.support import day, append_source_rows
from varve.domain.entities import HASHTAGS
from varve.plans.silver import merge_source


def read_parquet_footers(folder):
    return [pq.read_metadata(file) for file in Path(folder).rglob("*.parquet")]


def test_stored_version_is_smaller_than_its_hex_hash(lake):
    version_count = 20_000
    append_source_rows(
        lake.source_dir,
        HASHTAGS,
        [(key, f"tag{key}", 1, day(0)) for key in range(version_count)],
    )
    merge_source(lake, HASHTAGS)
    history = lake.table("silver", HASHTAGS.name)
    for [folder] in (history.folders(), history.write(history.read())):
        assert (
            0
            < sum(
                file.stat().st_size
                for file in Path(history.path, folder).glob("*.parquet")
            )
            < 56 * version_count
        )
