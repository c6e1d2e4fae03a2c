import string
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    column_values_preserved,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)
from tests.support import make_large_scale_session, to_multiset, rows
from tillbook.llm.queries import simhash_groups
from tillbook.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)
from tillbook.llm.vantage_tree import VantageTree, covering_balls

TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain_simhash(text):
    tokens = words((text or "").translate(TO_LOWER))
    shingles = [
        " ".join(tokens[i : i + 4]) for i in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    majority_bits = (
        2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
        for bit in range(64)
    )
    return sum(is_set << bit for bit, is_set in enumerate(majority_bits))


def find_pairs_within_distance(fingerprints, max_distance=4):
    within_distance = (
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )
    return set(map(tuple, np.argwhere(within_distance).tolist()))


def reference_component_ids(num_nodes, pairs):
    component_ids = np.arange(num_nodes)
    edges = np.array(list(pairs), int).reshape(-1, 2)
    while (component_ids[edges[:, 0]] != component_ids[edges[:, 1]]).any():
        np.minimum.at(
            component_ids, edges.ravel(), component_ids[edges[:, ::-1].ravel()]
        )
    return component_ids.tolist()


def generate_clustered_fingerprints(seed):
    """Generate random fingerprints, chains with steps near the distance threshold, and a dense cluster."""
    rng = np.random.default_rng(seed)

    def random_bitmask(num_bits, width=64):
        return np.uint64(
            sum(1 << int(bit) for bit in rng.choice(width, num_bits, replace=False))
        )

    fingerprints = list(rng.integers(2**64, size=1200, dtype=np.uint64))
    for _ in range(900):
        fingerprints.append(
            fingerprints[-1] ^ random_bitmask(4 if rng.random() < 0.9 else 5)
        )
    fingerprints += [
        fingerprints[0] ^ random_bitmask(rng.integers(7), width=22) for _ in range(1200)
    ]
    return np.unique(np.array([0, 2**64 - 1, *fingerprints], np.uint64))


def build_vantage_trees(fingerprints, max_distance):
    return [
        VantageTree(fingerprints, 8, max_distance, ball)
        for ball in covering_balls(max_distance)
    ]


@pytest.mark.parametrize("reach", [0, 1, 2, 3, 4, 9])
def test_vantage_tree_pairs_match_brute_force(reach):
    fingerprints = generate_clustered_fingerprints(1)
    actual = {
        pair
        for tree in build_vantage_trees(fingerprints, reach)
        for query_indices, match_indices in tree.pairs(fingerprints)
        for pair in zip(query_indices.tolist(), match_indices.tolist(), strict=True)
    }
    assert actual == find_pairs_within_distance(fingerprints, reach)


def test_covering_balls_include_every_four_bit_difference():
    differences = (
        np.uint64(1) << np.array(list(combinations(range(64), 4)), np.uint64)
    ).sum(axis=1)
    is_covered = [
        np.bitwise_count(differences & mask) <= radius
        for mask, radius in covering_balls(4)
    ]
    assert np.any(is_covered, axis=0).all()


def test_triangle_inequality_prunes_most_comparisons():
    fingerprints = np.unique(
        np.random.default_rng(2).integers(2**64, size=8000, dtype=np.uint64)
    )
    num_comparisons = sum(
        len(tree.leaves[leaf]) * len(query_indices)
        for tree in build_vantage_trees(fingerprints, 4)
        for leaf, query_indices in tree.visit(fingerprints)
    )
    assert num_comparisons < 0.05 * len(fingerprints) ** 2


@pytest.mark.parametrize("shard_size", [60, 10**6])
def test_spanning_edges_preserve_connected_components_with_far_fewer_edges(
    spark, shard_size
):
    fingerprints = generate_clustered_fingerprints(3)
    signed_fingerprints = fingerprints.view(np.int64).tolist()
    edges = rows(
        find_spanning_edges(
            table(spark, zip(signed_fingerprints), "fingerprint long"), 4, shard_size
        )
    )
    index_by_fingerprint = {
        value: index for index, value in enumerate(signed_fingerprints)
    }
    pairs = find_pairs_within_distance(fingerprints)
    actual = reference_component_ids(
        len(fingerprints),
        [(index_by_fingerprint[src], index_by_fingerprint[dst]) for src, dst in edges],
    )
    assert actual == reference_component_ids(len(fingerprints), pairs)
    assert len(edges) < len(pairs) / 8


def test_sample_corpus_groups_match_brute_force(spark, data_dir):
    docs = (
        pq.read_table(data_dir / "sf0.001" / "documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    fingerprints = [plain_simhash(text) for text in docs["text"]]
    component_ids = reference_component_ids(
        len(fingerprints), find_pairs_within_distance(np.array(fingerprints, np.uint64))
    )
    assert len(set(component_ids)) < len(fingerprints)
    assert collect_by_id(
        simhash_groups(spark, data_dir / "sf0.001"), "fingerprint", "component_id"
    ) == {
        doc_id: (f"{fingerprints[i]:016x}", docs["doc_id"][component_ids[i]])
        for i, doc_id in enumerate(docs["doc_id"])
    }


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "five words make a tie", generate_text(1, 30_000)]
    fingerprints = collect_by_id(
        near_duplicate_groups(table(spark, enumerate(texts))), "fingerprint"
    )
    assert [fingerprints[i] % 2**64 for i in range(len(texts))] == list(
        map(plain_simhash, texts)
    )


def test_handles_edge_case_rows_and_skewed_duplicate_group(spark):
    long_text = generate_text(1, 3000)
    docs = [
        (1, None),
        (2, " "),
        (3, long_text),
        (3, long_text),
        (None, long_text),
        (4, f"{long_text} MORE"),
    ]
    docs += [
        (None, generate_text(2)),
        *((doc_id, generate_text(3)) for doc_id in range(100, 400)),
    ]
    source_df = with_conflicting_columns(
        table(make_large_scale_session(spark), docs),
        "fingerprint",
        "component_id",
        "_copy",
    )
    groups_df = near_duplicate_groups(source_df)
    expected = [(1, 1), (2, 1), (3, 3), (3, 3), (None, 3), (4, 3), (None, None)]
    expected += [(doc_id, 100) for doc_id in range(100, 400)]
    assert to_multiset(groups_df.select("doc_id", "component_id")) == to_multiset(
        expected
    )

    deduplicated_df = drop_near_duplicates(source_df, groups_df)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 3, 100]
    assert deduplicated_df.columns == source_df.columns
    assert column_values_preserved(deduplicated_df)


def test_handles_empty_table(spark):
    empty_df = table(spark, [])
    assert drop_near_duplicates(empty_df, near_duplicate_groups(empty_df)).isEmpty()
