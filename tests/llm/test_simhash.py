import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_rows,
    write_documents,
)
from tests.support import (
    assert_rows_equal,
    executed_plan,
    create_df,
    settings,
    to_tuples,
)
from varve.llm import bk_trees, queries, simhash
from varve.llm.components import connected_components


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def clustered_fingerprints(seed):
    """Generate distinct signed fingerprints from one long and many short random walks, flipping a few bits per step."""
    rng, fingerprints = random.Random(seed), set()
    for length in (300, *[6] * 30):
        value = rng.getrandbits(64)
        for _ in range(length):
            value ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(30 if length > 6 else 64), rng.randint(1, 5)
                )
            )
            fingerprints.add(value - 2**63)
    return sorted(fingerprints)


@pytest.mark.parametrize("radius", [0, 4, 20])
def test_bk_tree_search_matches_brute_force(radius, monkeypatch):
    monkeypatch.setattr(bk_trees, "FRONTIER", 100)
    values = np.array(clustered_fingerprints(1))
    offsets = np.array([0, 1, 200, len(values)])
    tree_ids = np.repeat(np.arange(3), np.diff(offsets))
    matches = bk_trees.search(
        values, bk_trees.build(values, offsets), offsets, values, tree_ids, radius
    )
    pairs = [
        pair
        for probes, nodes in matches
        for pair in zip(values[probes].tolist(), values[nodes].tolist())
    ]
    expected = [
        pair
        for tree_id in range(3)
        for pair in find_pairs_within_radius(
            values[tree_ids == tree_id].tolist(), radius
        )
    ]
    assert sorted(pairs) == sorted(expected)


def test_bk_tree_children_are_keyed_by_distance_to_parent():
    edges = bk_trees.build(np.array([0b0000, 0b0001, 0b0011, 0b0010]), np.array([0, 4]))
    assert [divmod(edge, bk_trees.NUM_DISTANCES) for edge in edges[1:]] == [
        (0, 1),
        (0, 2),
        (1, 2),
    ]


@pytest.mark.parametrize("count", [10, 10**8, 10**12])
def test_fingerprints_within_radius_share_bucket_at_any_corpus_size(count):
    rng = random.Random(2)
    masks = simhash.bucket_masks(count, 4)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)


@pytest.mark.parametrize(
    ("shard_size", "broadcast_nodes"), [(20, 0), (20, 10_000), (simhash.SHARD_SIZE, 0)]
)
def test_skewed_buckets_preserve_connectivity(
    spark, shard_size, broadcast_nodes, monkeypatch
):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_NODES", broadcast_nodes)
    values = clustered_fingerprints(3)
    edges_df = simhash.spanning_links(
        create_df(spark, "fingerprint long", [(value,) for value in values]),
        4,
        shard_size,
    )
    assert reference_components(values, to_tuples(edges_df)) == reference_components(
        values, find_pairs_within_radius(values, 4)
    )


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(4).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 450)),
        (7, 7),
        (900, 900),
    ]
    expected = [(node, 0) for node in range(1, 100)] + [
        (node, 400) for node in (*range(401, 450), 500)
    ]
    assert_rows_equal(
        connected_components(create_df(spark, "a long, b long", edges)), expected
    )


def test_simhash_components_query_matches_reference(spark, data_dir, tmp_path):
    base_text = generate_text(5, 1500)
    rows = (
        read_sample_rows(data_dir)
        + edge_case_rows()
        + [(3000 + n, f"{base_text} edit{n}".upper()) for n in range(5)]
    )
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = reference_components(
        fingerprints, find_pairs_within_radius(fingerprints, 4)
    )

    def get_component_id(fp):
        return min(
            (
                other_id
                for other_id, other_fp in doc_fingerprints
                if other_fp in components[fp] and other_id is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{fp:016x}", get_component_id(fp)) for doc_id, fp in doc_fingerprints
    ]
    assert any(len(component) > 1 for component in components.values())
    assert_rows_equal(
        queries.simhash_components(spark, write_documents(tmp_path, rows)), expected
    )
    assert_rows_equal(
        queries.simhash_components(spark, write_documents(tmp_path, [])), []
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    text = generate_text(6, 2000)
    rows = [
        (None, text),
        (5, text + " more"),
        (5, text + " more"),
        (9, text),
        (None, "alone"),
        (3, None),
        (2, " "),
    ]
    deduplicated_df = simhash.drop_near_duplicates(create_documents_df(spark, rows))
    assert_rows_equal(
        deduplicated_df,
        [
            (*row, *["extra"] * len(CONFLICTING_COLUMNS))
            for row in (rows[1], rows[4], rows[6])
        ],
    )


def test_drop_near_duplicates_shuffles_text_once(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = executed_plan(
            simhash.drop_near_duplicates(
                create_documents_df(spark, [(1, "a"), (2, "b")])
            )
        )
    assert plan.partition("LocalTableScan")[0].count("Exchange") == 1
