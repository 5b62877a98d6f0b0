"""Connected components, computed in memory within a task or distributed over an edge table of any size."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.operators.joins import lookup_join
from varve.session import materialize


def local_connected_components(
    n_nodes: int, edge_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest node id in each node's component. Edge batches are streamed rather than kept in memory."""
    roots = np.arange(n_nodes)
    for src, dst in edge_batches:
        while (unmerged := roots[src] != roots[dst]).any():
            src = roots[src[unmerged]]
            dst = roots[dst[unmerged]]
            np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    return roots


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected `node` to its `root`, the smallest node in its component. Roots themselves have no row.

    `input_edges` has integer columns `a` and `b`. Alternating large-star and small-star steps (Kiveris et al., 2014)
    reduce each component to a star in a number of iterations logarithmic in its size. Neighbour lists are never
    collected: the minimum neighbour is aggregated and joined back in a way that lets Spark split skewed partitions.
    """
    edges = input_edges.filter(F.col("a") != F.col("b"))
    edges = materialize(
        edges.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
        ).distinct()
    )
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("node").alias("centre")).agg(
        F.min("root").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = lookup_join(edges, "root", _min_neighbours(edges), "centre", "left")
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined_df = lookup_join(edges, "node", _min_neighbours(edges), "centre")
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined_df.select(
        node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every component is a star, meaning each non-root node appears in exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    return (
        endpoints.groupBy("end")
        .agg(((F.min("side") == 0) & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .count()
        == 0
    )
