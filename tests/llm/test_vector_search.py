import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import write_table
from tests.support import assert_rows_equal, create_df, to_tuples
from varve.llm import queries, vector_search
from varve.llm.lsh import EXHAUSTIVE, LshParams

SCHEMA = {
    "vec_id": pa.int64(),
    "embedding": pa.list_(pa.float32()),
    "score": pa.string(),
    "shard": pa.string(),
}


def brute_force_knn(rows, query_ids, k):
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows], np.float64)
    norms = np.sqrt((matrix * matrix).sum(axis=1))
    neighbours = []
    for query_id in query_ids:
        query_idx = np.flatnonzero(ids == query_id)[0]
        scores = (matrix * matrix[query_idx]).sum(axis=1) / (norms * norms[query_idx])
        top_k = [idx for idx in np.lexsort((ids, -scores)) if idx != query_idx][:k]
        neighbours += [
            (query_id, rank, int(ids[idx]), float(scores[idx]))
            for rank, idx in enumerate(top_k, 1)
        ]
    return neighbours


def create_clustered_embeddings(spark, count=3000):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(150, 32))[np.arange(count) % 150] + 0.3 * rng.normal(
        size=(count, 32)
    )
    rows = list(enumerate(points.tolist()))
    return rows, create_df(spark, "vec_id long, embedding array<double>", rows)


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def test_earlier_probes_have_higher_hit_rates():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(2000, 16)) / 4
    perturbed = points + rng.normal(size=points.shape) * 0.3 / 4
    lsh_params = LshParams(tables=4, hashes=6, probes=60, radius=0.3)
    sequences = list(lsh_params.probe_sequences(points))
    hits = np.array(
        [
            np.isin(sequence, buckets)
            for sequence, buckets in zip(sequences, lsh_params.buckets(perturbed))
        ]
    )
    hit_rates = [part.mean() for part in np.split(hits, [4, 12, 30], axis=1)]
    assert hit_rates == sorted(hit_rates, reverse=True) and hit_rates[-1] > 0
    assert all(len(set(sequence)) == 60 for sequence in sequences)


def test_nearest_embeddings_reaches_90_percent_recall_with_exact_scores(
    spark, data_dir
):
    rows = to_tuples(pq.read_table(f"{data_dir}/sf0.1/embeddings.parquet"))
    ranked = brute_force_knn(
        rows, [row[0] for row in rows if row[0] % 50 == 0], len(rows)
    )
    expected = [row for row in ranked if row[1] <= 5]
    scores = {(row[0], row[2]): row[3] for row in ranked}
    actual = sorted(to_tuples(queries.nearest_embeddings(spark, f"{data_dir}/sf0.1")))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.9
    assert [row[3] for row in actual] == pytest.approx(
        [scores[row[0], row[2]] for row in actual], abs=1e-14
    )


def test_tuned_lsh_finds_clustered_neighbours_with_few_candidates(spark):
    rows, vectors_df = create_clustered_embeddings(spark)
    query_df = vectors_df.filter("vec_id < 400")
    lsh_params, sample_recall = vector_search.tune_hashing(
        vectors_df, query_df, 5, sample_size=100
    )
    actual = to_tuples(
        vector_search.search(vectors_df, query_df, 5, lsh_params, shard_values=10_000)
    )
    assert (
        sample_recall >= vector_search.TARGET_RECALL
        and recall(actual, brute_force_knn(rows, range(400), 5)) >= 0.9
    )

    unit_vectors = np.array([vector / np.linalg.norm(vector) for _, vector in rows])
    assert np.mean(
        [
            len(candidates)
            for candidates in lsh_params.candidates(unit_vectors, unit_vectors[:100])
        ]
    ) < 0.05 * len(rows)


def test_too_few_candidates_falls_back_to_exhaustive_search(spark):
    rows, vectors_df = create_clustered_embeddings(spark, 60)
    low_recall_params = LshParams(tables=1, hashes=20, probes=1, radius=0.01)
    assert_rows_equal(
        vector_search.find_nearest_neighbours(
            vectors_df, vectors_df.limit(3), 4, low_recall_params
        ),
        brute_force_knn(rows, range(3), 4),
    )


def test_ties_are_broken_by_smallest_id_across_shards(spark):
    vectors_df = create_df(
        spark,
        "vec_id long, embedding array<double>",
        [(n, [1e200, -3e200, 7e199]) for n in range(90)],
    )
    result_df = vector_search.search(
        vectors_df, vectors_df.filter("vec_id = 1"), 3, EXHAUSTIVE, shard_values=30
    )
    assert_rows_equal(result_df, [(1, 1, 0, 1.0), (1, 2, 2, 1.0), (1, 3, 3, 1.0)])


def test_invalid_vectors_are_excluded(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [1.0, 1.0]),
        (1, [1.0, 1.0]),
        (2, [-2.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [(50 * i, vector) for i, vector in enumerate(invalid_vectors, 1)]
    result_df = queries.nearest_embeddings(
        spark, write_table(tmp_path, "embeddings", SCHEMA, rows)
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert_rows_equal(result_df, [(0, 1, 1, math.sqrt(0.5)), (0, 2, 2, -1.0)])


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]],
    ids=["empty", "alone", "no query"],
)
def test_result_is_empty_without_queries_or_neighbours(spark, tmp_path, rows):
    assert_rows_equal(
        queries.nearest_embeddings(
            spark, write_table(tmp_path, "embeddings", SCHEMA, rows)
        ),
        [],
    )
