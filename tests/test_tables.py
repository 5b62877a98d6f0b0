from datetime import timedelta
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    day,
    create_df,
    interrupted_before_publishing,
    append_source_rows,
    to_tuples,
)
from varve import read_table
from varve.domain.entities import HASHTAGS, REACTIONS
from varve.plans import maintenance
from varve.plans.silver import merge_source
from varve.sources import files
from varve.sources.tables import POINTER_FILE, ROWS, Table
from varve.streaming.totals import upsert_counts


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


def test_rows_are_conformed_to_declared_schema_by_column_name(spark, path):
    Table(spark, path, "id bigint, name string").replace(
        create_df(spark, "name int, extra int, id int", [(7, 0, 1)])
    )
    stored_df = Table(spark, path).read()
    assert stored_df.schema.simpleString() == "struct<id:bigint,name:string>"
    assert_rows_equal(stored_df, [(1, "7")])


def test_failed_write_preserves_previous_data(spark, path):
    table = Table(spark, path)
    table.replace(spark.range(3))
    with pytest.raises(SparkRuntimeException, match="bad row"):
        table.replace(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('bad row')) AS id")
        )
    assert_rows_equal(Table(spark, path).read(), spark.range(3))


def test_old_snapshot_remains_readable_after_replace(spark, path):
    table = Table(spark, path)
    old_df = table.replace(spark.range(3))
    new_df = table.replace(spark.range(1))
    assert (old_df.count(), new_df.count()) == (3, 1)


def test_single_pointer_file_references_latest_data(spark, path):
    for row_count in (1, 2, 3):
        Table(spark, path).replace(spark.range(row_count))
    assert [entry.name for entry in Path(path).iterdir() if entry.is_file()] == [
        POINTER_FILE
    ]
    assert_rows_equal(read_table(spark, path), spark.range(3))


def test_micro_batch_append_is_idempotent(spark, path):
    for batch_id in (0, 0, 1, 1):
        Table(spark, path).append(
            spark.range(batch_id, batch_id + 1), batch_id=batch_id
        )
    assert_rows_equal(Table(spark, path).read(), spark.range(2))
    with pytest.raises(ValueError, match="ahead of its stream checkpoint"):
        Table(spark, path).append(spark.range(1), batch_id=0)


def test_only_files_with_affected_rows_are_rewritten(spark, path):
    table = Table(spark, path)
    files_before = set(table.replace(spark.range(40, numPartitions=4)).inputFiles())
    affected_df, retained_files = table.split(ROWS, lambda df: df.filter("id = 15"))
    assert_rows_equal(affected_df, spark.range(10, 20))
    table.add(
        {ROWS: table.write(affected_df.filter("id <> 15"))}, {ROWS: retained_files}
    )
    assert len(files_before & set(table.read().inputFiles())) == 3
    assert_rows_equal(table.read(), spark.range(40).filter("id <> 15"))
    assert table.expired_folders(timedelta(0)) == []


@pytest.mark.parametrize("layout", [None, "id"])
def test_upsert_counts_sums_deltas_and_drops_zero_totals(spark, path, layout):
    schema = "id bigint, kind string, n bigint"
    table = Table(spark, path, schema)
    for deltas in (
        [(1, "a", -1), (1, None, 2)],
        [(1, "a", 1), (1, None, 1), (2, "b", 1), (2, "b", 1)],
        [],
    ):
        upsert_counts(table, create_df(spark, schema, deltas), ["id", "kind"], layout)
    assert_rows_equal(read_table(spark, path), [(1, None, 3), (2, "b", 2)])


def test_compaction_preserves_all_rows_after_interruption(spark, path):
    table = Table(spark, path)
    table.replace(spark.range(100, numPartitions=10))
    target_bytes = files.size(spark, path) // 3
    with interrupted_before_publishing("table"):
        table.compact(target_bytes)
    assert len(Table(spark, path).read().inputFiles()) == 10
    table.compact(target_bytes)
    compacted_file_count = len(table.read().inputFiles())
    table.compact(target_bytes)
    assert len(table.read().inputFiles()) <= compacted_file_count <= 3
    assert_rows_equal(table.read(), spark.range(100))


def test_replaced_folders_expire_only_after_retention_period(spark, lake):
    table = lake.table("gold", "numbers")
    table.replace(spark.range(1))
    [replaced_folder] = (f"{table.path}/{folder}" for folder in table.folders())
    table.replace(spark.range(2))
    assert table.expired_folders() == []
    assert table.expired_folders(timedelta(0)) == [replaced_folder]
    assert_rows_equal(
        maintenance.list_expired_folders(spark, lake.root, retention_hours=0).select(
            "folder"
        ),
        [(replaced_folder,)],
    )
    assert Path(replaced_folder).exists()


def test_histories_can_be_merged_after_lake_compaction(spark, lake):
    for load_day in range(3):
        append_source_rows(
            lake.source_dir,
            HASHTAGS,
            [(key, f"tag {load_day}", 0, day(load_day)) for key in range(20)],
        )
        history = merge_source(lake, HASHTAGS)
    assert_rows_equal(
        maintenance.compact_lake(spark, lake.root), [(history.path, 3, 2)]
    )
    assert_rows_equal(merge_source(lake, HASHTAGS).read(), history.read())


def test_add_partitions_rejects_unpartitioned_folder(spark, path):
    spark.range(1).write.parquet(path)
    with pytest.raises(ValueError, match="not partitioned"):
        files.add_partitions(spark.range(1).withColumn("part", F.lit(1)), path, "part")


def test_clustered_files_are_sorted_and_do_not_overlap(spark, lake):
    rows = [
        (None if n % 3 == 0 else n * 7919 % 500, n, n, n, "like", day(0))
        for n in range(3000)
    ]
    source_bytes = append_source_rows(lake.source_dir, REACTIONS, rows).stat().st_size
    stored_df = maintenance.clustered_write_reactions(
        spark, lake.source_dir, file_bytes=source_bytes // 9
    )
    assert_rows_equal(stored_df.drop("data_file"), rows)
    file_uris = [uri for (uri,) in to_tuples(stored_df.select("data_file").distinct())]
    id_columns = [pq.read_table(urlparse(uri).path)["reaction_id"] for uri in file_uris]
    ids_per_file = sorted(
        filter(None, (column.drop_null().to_pylist() for column in id_columns))
    )
    assert all(ids == sorted(ids) for ids in ids_per_file)
    assert len(ids_per_file) > 3 and all(
        prev[-1] < curr[0] for prev, curr in pairwise(ids_per_file)
    )
    assert max(column.null_count for column in id_columns) < 600
