"""Tests for ranks, running totals and medians against brute-force results."""

import random
import statistics
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df, settings, to_tuples
from varve.operators.ranking import (
    compute_medians,
    with_dense_rank,
    with_running_totals,
)


@pytest.fixture(autouse=True)
def several_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_dense_rank_handles_ties_without_gaps(spark):
    df = create_df(spark, "day int, n int", [(1, 5), (1, 5), (1, 0), (2, 0)])
    assert_rows_equal(
        with_dense_rank(df, ["day"], F.col("n"), "rank"),
        [(1, 5, 1), (1, 5, 1), (1, 0, 2), (2, 0, 1)],
    )


def test_running_totals_accumulate_across_partitions(spark):
    amounts_by_group = {"large": [i * 37 % 11 - 3 for i in range(500)], "small": [4]}
    rows = [
        (group, i, amount)
        for group, amounts in amounts_by_group.items()
        for i, amount in enumerate(amounts)
    ]
    totals_df = with_running_totals(
        create_df(spark, "kind string, at int, n bigint", rows), ["kind"], ["at"], ["n"]
    )
    assert_rows_equal(
        totals_df.select("kind", "at", "running_n", "total_n"),
        [
            (group, i, running_total, sum(amounts))
            for group, amounts in amounts_by_group.items()
            for i, running_total in enumerate(accumulate(amounts))
        ],
    )


def test_medians_are_exact(spark):
    rng = random.Random(3)
    columns = {
        "even": [rng.random() for _ in range(200)],
        "odd": [None, *(rng.random() for _ in range(199))],
        "tied": [0.0, 1.0] * 100,
        "empty": [None] * 200,
    }
    df = create_df(
        spark, ", ".join(f"{name} double" for name in columns), zip(*columns.values())
    )
    non_null_values = {
        name: [value for value in values if value is not None]
        for name, values in columns.items()
    }
    assert compute_medians(df, columns) == {
        name: statistics.median(values)
        for name, values in non_null_values.items()
        if values
    }
