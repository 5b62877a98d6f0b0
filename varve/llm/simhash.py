"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

A single tree over all fingerprints would prune poorly, so they are bucketed using the pigeonhole principle: if the
64 bits are split into blocks, two fingerprints within the radius differ in at most `radius` blocks. Each combination
of matching blocks partitions the fingerprints into buckets, with one tree per bucket. An oversized bucket is
sharded into several trees of bounded size. These are broadcast to the tasks holding the bucket's other shards, or
replicated by a shuffle if their measured size exceeds the broadcast limit. All other trees are searched locally.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varve.llm import bk_trees
from varve.llm.batches import apply_text_udf, offsets_to_segment_ids
from varve.llm.components import connected_components, local_connected_components
from varve.llm.corpus import document_key, wrap_with_key
from varve.operators.joins import lookup_join
from varve.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
SHARD_SIZE = 4096

# Target mean bucket size for unrelated fingerprints. Blocks are added, up to a limit, until it is met.
MEAN_BUCKET_SIZE = 256
MAX_BROADCAST_NODES = 2_000_000
NODES_PER_STEP = 1 << 18
HASHES_PER_STEP = 1 << 16


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASHES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + HASHES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the 64-bit SimHash: the bits set in more than half of the XXH64 hashes of the text's word shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words forms a
    single shingle, and a null or blank text has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.StringArray) -> pa.Array:
        return pa.array(
            [
                _fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return apply_text_udf(fingerprint_batch, "long", text)


def bucket_masks(count: int, radius: int) -> list[int]:
    """Return bit masks for `count` fingerprints such that any pair within `radius` is equal under at least one."""
    if not 0 <= radius < 32:
        raise ValueError(
            "the distance must be from 0 to 31 bits; unrelated texts differ in 32"
        )
    n_blocks = radius + 1
    while (
        count / 2 ** (64 * (n_blocks - radius) / n_blocks) > MEAN_BUCKET_SIZE
        and n_blocks < radius + 3
    ):
        n_blocks += 1
    block_masks = [
        (1 << 64 * (block + 1) // n_blocks) - (1 << 64 * block // n_blocks)
        for block in range(n_blocks)
    ]
    masks = [
        sum(combination)
        for combination in itertools.combinations(block_masks, n_blocks - radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _rebatch_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches of trees into slices of about `NODES_PER_STEP` nodes."""
    for batch in batches:
        _, starts = np.unique(
            batch["nodes"].offsets.to_numpy()[:-1] // NODES_PER_STEP, return_index=True
        )
        for start, stop in itertools.pairwise([*starts, len(batch)]):
            yield batch.slice(start, stop - start)


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def _with_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shards in _rebatch_trees(batches):
        nodes, offsets = _flatten_lists(shards["nodes"])
        edges = pa.ListArray.from_arrays(
            offsets.astype(np.int32), bk_trees.build(nodes, offsets)
        )
        yield shards.append_column("edges", edges)


def _build_shard_trees(
    fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Build one BK-tree per shard, as a row of `bucket`, `shards` (the shard count), `shard`, `nodes` and `edges`."""
    masks = [
        F.lit(mask).cast("long") for mask in bucket_masks(fingerprints.count(), radius)
    ]
    buckets = F.array(
        *(F.xxhash64(mask, F.col("fingerprint").bitwiseAND(mask)) for mask in masks)
    )
    bucketed = fingerprints.select("fingerprint", F.explode(buckets).alias("bucket"))
    shard_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / shard_size).alias("shards")
    )
    shards = (
        lookup_join(
            bucketed,
            "bucket",
            materialize(shard_counts.filter(F.col("shards") > 1)),
            "bucket",
            "left",
        )
        .fillna({"shards": 1})
        .groupBy(
            "bucket",
            "shards",
            F.pmod(F.xxhash64("fingerprint"), "shards").alias("shard"),
        )
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("nodes"))
        .filter((F.size("nodes") > 1) | (F.col("shards") > 1))
    )
    schema = (
        "bucket long, shards long, shard long, nodes array<long>, edges array<long>"
    )
    return materialize(shards.mapInArrow(_with_edges, schema))


def _cross_shard_probes(trees: DataFrame) -> DataFrame:
    """Pair each tree in a multi-shard bucket with the fingerprints of each later shard in that bucket, as `probes`."""
    sharded_trees = trees.filter(F.col("shards") > 1)
    probe_shards = sharded_trees.select(
        "bucket", F.col("shard").alias("host"), F.col("nodes").alias("probes")
    )
    if (
        sharded_trees.agg(F.zeroifnull(F.sum(F.size("nodes")))).first()[0]
        <= MAX_BROADCAST_NODES
    ):
        return (
            probe_shards.repartition("bucket", "host")
            .join(F.broadcast(sharded_trees), "bucket")
            .filter("shard < host")
        )
    later_shards = F.explode(F.sequence(F.col("shard") + 1, F.col("shards") - 1))
    replicated_trees = sharded_trees.filter("shard + 1 < shards").withColumn(
        "host", later_shards
    )
    return replicated_trees.join(probe_shards, ["bucket", "host"]).repartition(
        "bucket", "shard", "host"
    )


def spanning_links(
    fingerprints: DataFrame, radius: int = MAX_DISTANCE, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct fingerprints that give the same components as all pairs within `radius`.

    Each task reduces a batch's matches to at most one edge per fingerprint, so dense clusters never emit all pairs.
    """

    def probe_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_trees(batches):
            (nodes, offsets), (probes, probe_offsets) = _flatten_lists(
                batch["nodes"]
            ), _flatten_lists(batch["probes"])
            values, vertex_ids = np.unique(
                np.concatenate([nodes, probes]), return_inverse=True
            )
            matches = bk_trees.search(
                nodes,
                _flatten_lists(batch["edges"])[0],
                offsets,
                probes,
                offsets_to_segment_ids(probe_offsets),
                radius,
            )
            roots = values[
                local_connected_components(
                    len(values),
                    ((vertex_ids[len(nodes) + a], vertex_ids[b]) for a, b in matches),
                )
            ]
            yield pa.record_batch(
                {"a": values[roots != values], "b": roots[roots != values]}
            )

    trees = _build_shard_trees(fingerprints, radius, shard_size)
    local_probes = trees.select("nodes", "edges", F.col("nodes").alias("probes"))
    return local_probes.unionByName(
        _cross_shard_probes(trees).select(local_probes.columns)
    ).mapInArrow(probe_trees, "a long, b long")


def _cluster_documents(
    documents: DataFrame, shingle_words: int, radius: int, shard_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: `key` and `fingerprint` per row, and `root` and `first` document per distinct fingerprint."""
    doc_fingerprints = documents.select(
        document_key().alias("key"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    doc_fingerprints = materialize(doc_fingerprints)
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = connected_components(
        spanning_links(distinct_fingerprints, radius, shard_size)
    )
    clusters = lookup_join(distinct_fingerprints, "fingerprint", roots, "node", "left")
    return doc_fingerprints, clusters.withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the smallest id in its connected component).

    Fingerprints are linked when their Hamming distance is at most `max_distance`, including those of null and blank
    texts. Identical fingerprints are deduplicated before the search. Duplicate rows get the same result, and
    `component_id` is null only if every id in the component is null.
    """
    doc_fingerprints, clusters = _cluster_documents(
        documents, shingle_words, max_distance, shard_size
    )
    component_ids = clusters.groupBy("root").agg(
        F.min("first.key.doc_id").alias("component_id")
    )
    assignments = lookup_join(clusters, "root", component_ids, "root").select(
        "fingerprint", "component_id"
    )
    return lookup_join(
        doc_fingerprints, "fingerprint", assignments, "fingerprint"
    ).select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one row per component, choosing the smallest id (nulls last) and preserving all columns.

    Ties on the id are broken by a hash of the text, then by the remaining columns.
    """
    _, clusters = _cluster_documents(documents, shingle_words, max_distance, shard_size)
    canonical_keys = (
        clusters.groupBy("root").agg(F.min("first").alias("first")).select("first.key")
    )
    window = Window.partitionBy("key").orderBy(
        F.col("document").dropFields("text").cast("string")
    )
    deduplicated = (
        wrap_with_key(documents)
        .withColumn("repeat", F.row_number().over(window))
        .filter(F.col("repeat") == 1)
    )
    return deduplicated.join(canonical_keys, "key", "left_semi").select("document.*")
