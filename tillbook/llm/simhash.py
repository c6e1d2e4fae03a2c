"""Near-duplicate detection using SimHash and exact range search over vantage-point trees.

Fingerprints are deduplicated first. The top levels of each tree, built from a sample, assign every
fingerprint to a primary shard and replicate it to shards whose boundary is nearby. Each shard
builds a subtree over its primary points and queries it with both those points and the replicas.
The sample only affects load balancing: every match is found regardless of the tree structure.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, chain, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillbook.functions.names import unique_column_name
from tillbook.llm.columns import text_bytes
from tillbook.llm.vantage_tree import VantageTree, covering_balls
from tillbook.operators.components import find_connected_components
from tillbook.operators.skew import join_aggregated, lookup
from tillbook.storage.publish import materialize

HASH_SEED = 42

_MIN_SHARDS = 8
_SAMPLES_PER_SHARD = 16
_LEAF_SIZE = 256
_QUERIES_PER_BATCH = 1 << 16
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = 500_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate group ``component_id``.

    Fingerprints match if their Hamming distance is at most ``max_distance``. Each connected
    component is identified by its minimum ``doc_id``. A task holds at most roughly ``shard_size``
    distinct fingerprints.

    Null and blank texts have fingerprint 0, which is matched like any other. Long texts are not
    truncated. Duplicate rows are preserved. A row with a null id is assigned to a component but
    never supplies its id. Empty input produces empty output, and other columns are ignored.
    """
    fingerprints_df = materialize(
        docs.select("doc_id", fingerprint(shingle_words).alias("fingerprint"))
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges_df = find_spanning_edges(
        distinct_df.select("fingerprint"), max_distance, shard_size
    )
    roots_df = find_connected_components(
        edges_df, "fingerprint", "other"
    ).withColumnRenamed("node", "fingerprint")
    root = F.coalesce("root", "fingerprint")
    membership_df = materialize(
        join_aggregated(distinct_df, roots_df, "fingerprint").withColumn("root", root)
    )
    component_ids = membership_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    components_df = lookup(membership_df, component_ids, "root", "inner")
    return lookup(fingerprints_df, components_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the document whose id is its group's ``component_id``, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. Null ids are dropped.
    """
    row_number_col = unique_column_name(docs, "copy")
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    canonical_ids = (
        groups.filter(F.col("doc_id") == F.col("component_id"))
        .select("doc_id")
        .distinct()
    )
    deduplicated_df = (
        docs.withColumn(row_number_col, row_number)
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )
    return join_aggregated(deduplicated_df, canonical_ids, "doc_id", "left_semi")


def fingerprint(shingle_words: int) -> Column:
    """Return the SimHash of ``text`` as a long: the bitwise majority of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text shorter than one shingle is treated as one shingle.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(_simhash(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.frombuffer(packed, np.int64))

    return simhash(text_bytes())


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return (``fingerprint``, ``other``) edges with the same components as the full match graph.

    Each shard emits at most one edge per distinct fingerprint it receives, so a dense cluster of
    near duplicates never produces a quadratic number of pairs.
    """
    num_fingerprints = fingerprints.count()
    sample_size = _SAMPLES_PER_SHARD * max(
        _MIN_SHARDS, math.ceil(num_fingerprints / shard_size)
    )
    sample_key = F.xxhash64("fingerprint")
    candidates_df = fingerprints.filter(
        sample_key % max(1, num_fingerprints // (2 * sample_size)) == 0
    )
    sample = _to_uint64(
        candidates_df.orderBy(sample_key).limit(sample_size).toArrow()["fingerprint"]
    )
    balls = covering_balls(max_distance)
    routing_trees = [
        VantageTree(sample, _SAMPLES_PER_SHARD, max_distance, ball) for ball in balls
    ]
    routed_schema = "tree int, shard int, visiting boolean, fingerprints array<long>"
    return (
        fingerprints.mapInArrow(partial(_route_to_shards, routing_trees), routed_schema)
        .repartitionById(
            sum(len(tree.leaves) for tree in routing_trees), F.col("shard")
        )
        .sortWithinPartitions("visiting")
        .mapInArrow(
            partial(_find_shard_edges, max_distance), "fingerprint long, other long"
        )
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (islice(words, i, None) for i in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    # A histogram per byte position needs one eighth of the operations of counting individual bits.
    byte_bins = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 8 * 256, 256)
    bit_counts = (
        np.bincount(byte_bins.ravel(), minlength=8 * 256).reshape(8, 256)
        @ _BYTE_TO_BITS
    )
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _route_to_shards(
    tops: list[VantageTree], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's primary points and replicas, with shard ids unique across all trees."""
    shard_offsets = list(accumulate((len(tree.leaves) for tree in tops), initial=0))
    for batch in batches:
        points = _to_uint64(batch["fingerprint"])
        for tree_index, tree in enumerate(tops):
            for leaf, primaries, replicas in _assign_points_to_leaves(tree, points):
                yield pa.record_batch(
                    {
                        "tree": pa.array([tree_index] * 2, pa.int32()),
                        "shard": pa.array(
                            [shard_offsets[tree_index] + leaf] * 2, pa.int32()
                        ),
                        "visiting": [False, True],
                        "fingerprints": [
                            primaries.view(np.int64),
                            replicas.view(np.int64),
                        ],
                    }
                )


def _assign_points_to_leaves(
    tree: VantageTree, points: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each leaf with its primary points and the points that must be replicated to it."""
    primary_leaves = np.empty(len(points), int)
    for leaf, primary_indices in tree.visit(points, overlap=False):
        primary_leaves[primary_indices] = leaf
    for leaf, nearby_indices in tree.visit(points):
        primary_leaf = primary_leaves[nearby_indices]
        # Each pair of leaves only needs one-way replication; parity picks the way to balance load.
        is_replica = (primary_leaf != leaf) & (
            (primary_leaf < leaf) == ((primary_leaf + leaf) % 2 == 0)
        )
        yield leaf, points[nearby_indices[primary_leaf == leaf]], points[
            nearby_indices[is_replica]
        ]


def _find_shard_edges(
    reach: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's spanning edges.

    Primary points must arrive first and are indexed in memory. Replicas are streamed as queries.
    """
    primary_chunks, replica_batches = [], iter(())
    for batch in batches:
        num_primary_rows = batch["visiting"].false_count
        primary_chunks.append(
            _to_uint64(batch["fingerprints"][:num_primary_rows].flatten())
        )
        if num_primary_rows < len(batch):
            replica_batches = chain([batch[num_primary_rows:]], batches)
            break
    if not primary_chunks:
        return
    primaries = np.concatenate(primary_chunks)
    ball = covering_balls(reach)[batch["tree"][0].as_py()]
    tree = VantageTree(primaries, _LEAF_SIZE, reach, ball)
    num_primaries = len(primaries)
    # The current replicas are indexed after the primaries, so a matched replica is never a root.
    parents = np.arange(num_primaries + _QUERIES_PER_BATCH)

    for start in range(0, num_primaries, _QUERIES_PER_BATCH):
        for query_indices, match_indices in tree.pairs(
            primaries[start : start + _QUERIES_PER_BATCH]
        ):
            _union_components(parents, start + query_indices, match_indices)
    for batch in replica_batches:
        replicas = _to_uint64(batch["fingerprints"].flatten())
        for start in range(0, len(replicas), _QUERIES_PER_BATCH):
            queries = replicas[start : start + _QUERIES_PER_BATCH]
            query_nodes = num_primaries + np.arange(len(queries))
            parents[query_nodes] = query_nodes
            for query_indices, match_indices in tree.pairs(queries):
                _union_components(parents, num_primaries + query_indices, match_indices)
            is_matched = parents[query_nodes] != query_nodes
            yield _to_edge_batch(
                queries[is_matched],
                primaries[_find_roots(parents, query_nodes[is_matched])],
            )
    non_root_nodes = np.flatnonzero(parents[:num_primaries] != np.arange(num_primaries))
    yield _to_edge_batch(
        primaries[non_root_nodes], primaries[_find_roots(parents, non_root_nodes)]
    )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the roots of ``nodes`` in a union-find forest, applying path halving."""
    while not np.array_equal(grandparents := parents[parents[nodes]], nodes):
        parents[nodes] = grandparents
        nodes = grandparents
    return nodes


def _union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the components of each pair of nodes, keeping the root with the lower index."""
    while left.size:
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _to_edge_batch(fingerprints: np.ndarray, others: np.ndarray) -> pa.RecordBatch:
    columns = {
        "fingerprint": fingerprints.view(np.int64),
        "other": others.view(np.int64),
    }
    return pa.record_batch(columns)


def _to_uint64(fingerprints: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return fingerprints.to_numpy().view(np.uint64)
