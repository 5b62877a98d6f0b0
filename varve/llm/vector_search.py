"""Approximate nearest neighbour search by cosine similarity: multiprobe p-stable LSH, then exact reranking.

Vectors are hash-partitioned into shards of bounded size. The hash includes the id, so duplicate embeddings cannot
cause skew. Each shard builds its own hash tables, processes queries in blocks and emits only each query's top k.

Both inputs have `vec_id` and `embedding` columns. Rows with a null id are ignored, as are vectors that are null,
zero, or contain a null or non-finite component. Shorter vectors are zero-padded. Rows that share an id are
deduplicated, keeping the highest score.
"""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varve.llm.lsh import EXHAUSTIVE, LshParams
from varve.session import materialize

TABLES = 32
PROBES = 1024
MAX_HASHES = 24
TARGET_RECALL = 0.96
TUNING_QUERIES = 200

# Target number of vector components per shard or query block.
SHARD_VALUES = 1 << 20

# Lower bound on the LSH radius, so that buckets stay wide enough when most neighbours are exact duplicates.
MIN_RADIUS = 0.05


def _to_scaled_matrix(vectors: pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaling each row losslessly by a power of two to keep squares in range."""
    vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _compute_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / _compute_norms(matrix)[:, None]


def _search_shard(
    shard: pa.Table,
    query_block: pa.Table,
    k: int,
    lsh_params: LshParams,
    dimension: int,
) -> pa.Table:
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(shard) and len(query_block):
        ids = shard["vec_id"].to_numpy()
        query_ids = query_block["vec_id"].to_numpy()
        vectors = _to_scaled_matrix(shard["embedding"], dimension)
        queries = _to_scaled_matrix(query_block["embedding"], dimension)
        norms = _compute_norms(vectors)
        shortlist_size = k + len(ids) - len(np.unique(ids))
        candidates = lsh_params.candidates(
            _normalize_rows(vectors), _normalize_rows(queries)
        )
        for query_id, query, query_norm, indices in zip(
            query_ids, queries, _compute_norms(queries), candidates
        ):
            indices = indices[ids[indices] != query_id]
            scores = np.einsum("ij,j->i", vectors[indices], query) / (
                norms[indices] * query_norm
            )
            if len(indices) > shortlist_size:
                in_shortlist = (
                    scores >= np.partition(scores, -shortlist_size)[-shortlist_size]
                )
                indices = indices[in_shortlist]
                scores = scores[in_shortlist]
            order = np.lexsort((ids[indices], -scores))
            top_k = order[
                np.sort(np.unique(ids[indices[order]], return_index=True)[1])[:k]
            ]
            results.append(
                (np.full(len(top_k), query_id), ids[indices[top_k]], scores[top_k])
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select `vec_id` and `embedding` from rows with a non-null id and a finite, non-zero vector."""
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return vectors.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def _get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    count, dimension = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    return count, dimension or 1


def search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    lsh_params: LshParams,
    shard_values: int = SHARD_VALUES,
) -> DataFrame:
    """Find each query's `k` nearest LSH candidates, excluding its own id and breaking ties by the smaller id.

    Returns `query_id`, a 1-based `rank`, `vec_id` and the exact cosine similarity as `score`.
    """
    vectors = filter_valid_vectors(vectors)
    queries = filter_valid_vectors(queries)
    counts, dimensions = zip(
        _get_count_and_dimension(vectors), _get_count_and_dimension(queries)
    )
    dimension = max(dimensions)
    n_shards, n_blocks = (
        max(math.ceil(count * dimension / shard_values), 1) for count in counts
    )

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ):
        partitioned_df = df.withColumn(
            partition_col, F.pmod(F.hash("vec_id", "embedding"), F.lit(n_partitions))
        )
        replicated_df = partitioned_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        return replicated_df.groupBy("shard", "block")

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(shard, query_block, k, lsh_params, dimension)

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        partition_and_replicate(
            vectors.distinct(), "shard", n_shards, "block", n_blocks
        )
        .cogroup(
            partition_and_replicate(
                queries.distinct(), "block", n_blocks, "shard", n_shards
            )
        )
        .applyInArrow(search_shard, "query_id long, vec_id long, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def tune_hashing(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    sample_size: int = TUNING_QUERIES,
) -> tuple[LshParams, float]:
    """Return the most selective LSH parameters that reach `target_recall`, along with their measured recall.

    Ground truth comes from a brute-force search of at most `sample_size` queries. The number of hashes per table
    is then increased for as long as those queries still probe the buckets of enough of their true neighbours.
    """
    sample_df = materialize(
        filter_valid_vectors(queries)
        .orderBy(F.xxhash64("vec_id"), "embedding")
        .limit(sample_size)
    )
    ground_truth_df = search(vectors, sample_df, k, EXHAUSTIVE)
    pairs = (
        filter_valid_vectors(vectors)
        .join(
            F.broadcast(
                ground_truth_df.join(sample_df.toDF("query_id", "query"), "query_id")
            ),
            "vec_id",
        )
        .groupBy("query_id", "vec_id", "score")
        .agg(F.max("query").alias("query"), F.max("embedding").alias("embedding"))
        .toArrow()
    )
    best = EXHAUSTIVE, 1.0
    if not len(pairs):
        return best
    dimension = max(
        len(vector) for name in ("query", "embedding") for vector in pairs[name]
    )
    _, first_indices, query_indices = np.unique(
        pairs["query_id"].to_numpy(), return_index=True, return_inverse=True
    )
    query_vectors, neighbours = (
        _normalize_rows(_to_scaled_matrix(pairs[name], dimension))
        for name in ("query", "embedding")
    )
    radius = max(
        float(np.quantile(_compute_norms(query_vectors - neighbours), target_recall)),
        MIN_RADIUS,
    )
    lsh_params = LshParams(TABLES, 0, PROBES, radius)
    while lsh_params.hashes < MAX_HASHES:
        lsh_params = replace(lsh_params, hashes=lsh_params.hashes + 1)
        probed_buckets = [
            set(sequence.tolist())
            for sequence in lsh_params.probe_sequences(query_vectors[first_indices])
        ]
        neighbour_buckets = lsh_params.buckets(neighbours).tolist()
        recall = float(
            np.mean(
                [
                    not probed_buckets[i].isdisjoint(buckets)
                    for i, buckets in zip(query_indices, neighbour_buckets)
                ]
            )
        )
        if recall < target_recall:
            break
        best = lsh_params, recall
    return best


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, lsh_params: LshParams | None = None
) -> DataFrame:
    """Run `search`, tuning LSH parameters by default. Queries with fewer than `k` results fall back to brute force."""
    results_df = materialize(
        search(vectors, queries, k, lsh_params or tune_hashing(vectors, queries, k)[0])
    )
    complete_query_ids = results_df.filter(F.col("rank") == k).select(
        F.col("query_id").alias("vec_id")
    )
    incomplete_queries = materialize(
        filter_valid_vectors(queries).join(complete_query_ids, "vec_id", "left_anti")
    )
    if incomplete_queries.isEmpty():
        return results_df
    fallback_df = search(vectors, incomplete_queries, k, EXHAUSTIVE)
    return results_df.join(
        complete_query_ids.toDF("query_id"), "query_id", "left_semi"
    ).unionByName(fallback_df)
