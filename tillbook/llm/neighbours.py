"""Approximate maximum inner product search using randomly rotated one-bit codes.

Each vector is encoded as the signs of its rotated residual from the centroid, plus two scalars.
These give an unbiased inner product estimate and an error bound, so only vectors whose upper bound
reaches a query's top scores need exact scoring. See Gao and Long, "RaBitQ" (SIGMOD 2024).

Both the index and the queries may be too large for one machine. They are partitioned into blocks,
and each pair of blocks (a tile) is searched in its own task, which emits only its top k per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tillbook.llm.columns import with_struct_fields
from tillbook.operators.ranking import max_row_per_key
from tillbook.storage.folders import Folder
from tillbook.storage.publish import materialize, staged

_ESTIMATES_PER_BATCH = 1 << 20
_CANDIDATES_PER_RESULT = 8
_MIN_BLOCKS = 3
_QUANTISED_VECTOR_TYPE = pa.struct(
    {"bits": pa.binary(), "scale": pa.float64(), "error": pa.float64()}
)
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class Quantiser:
    centre: np.ndarray
    rotation: np.ndarray

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return packed ``bits``, their ``scale`` and the standard ``error`` for a unit query."""
        residuals = (vectors - self.centre) @ self.rotation
        dimensions = len(self.centre)
        squared_norms = np.square(residuals).sum(axis=1)
        l1_norms = np.abs(residuals).sum(axis=1)
        scale = np.divide(
            squared_norms, l1_norms, out=np.zeros_like(l1_norms), where=l1_norms > 0
        )
        # The quantisation error (scaled signs minus residual) is orthogonal to the residual.
        squared_error = np.maximum(dimensions * scale**2 - squared_norms, 0)
        return (
            np.packbits(residuals > 0, axis=1),
            scale,
            np.sqrt(squared_error / max(dimensions - 1, 1)),
        )

    def estimates(
        self, bits: np.ndarray, scale: np.ndarray, queries: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each query's estimated inner products with all encoded vectors."""
        signs = np.unpackbits(bits, axis=1, count=len(self.centre)) * 2.0 - 1
        batch_size = max(1, _ESTIMATES_PER_BATCH // len(bits))
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            yield from (batch @ self.rotation) @ signs.T * scale + (
                batch @ self.centre
            )[:, None]


@dataclass(frozen=True)
class BitIndex:
    """An index of binary-quantised vectors.

    ``entries`` has the columns ``vec_id``, ``embedding``, ``bits``, ``scale`` and ``error``.
    """

    quantiser: Quantiser
    entries: DataFrame
    size: int

    def save(self, target: Folder) -> None:
        """Write the index to ``target`` so it outlives the Spark application."""
        arrays = {
            name: values.tolist() for name, values in vars(self.quantiser).items()
        }
        with staged(target) as staging_path:
            folder = Folder(target.spark, staging_path)
            self.entries.write.parquet((folder / "entries").path)
            folder.write_json("index.json", {**arrays, "size": self.size})

    @classmethod
    def load(cls, folder: Folder) -> BitIndex:
        metadata = folder.read_json("index.json")
        quantiser = Quantiser(
            np.array(metadata["centre"]), np.array(metadata["rotation"])
        )
        return cls(
            quantiser,
            folder.spark.read.parquet((folder / "entries").path),
            metadata["size"],
        )


def build_index(vectors: DataFrame, *, seed: int = 0) -> BitIndex:
    """Build an index of every valid ``embedding``, keyed by its integer ``vec_id``.

    Drops rows with a null id; vectors that are null, empty or zero, or contain a null or non-finite
    component; and vectors whose dimension is not the most common one. Rows are deduplicated by id,
    keeping the vector that sorts last. Empty input produces an empty index, and other columns are
    ignored.
    """
    valid_vectors = _clean_vectors(vectors)
    dimension_counts = valid_vectors.groupBy(
        F.size("embedding").alias("length")
    ).count()
    dimensions, size = dimension_counts.orderBy(F.desc("count"), "length").first() or (
        1,
        0,
    )
    valid_vectors = valid_vectors.filter(F.size("embedding") == dimensions)

    centroid = np.zeros(dimensions)
    for axis, mean in (
        valid_vectors.select(F.posexplode("embedding"))
        .groupBy("pos")
        .avg("col")
        .collect()
    ):
        # Round so the result does not depend on floating-point summation order.
        centroid[axis] = float(f"{mean:.4g}")
    gaussian = np.random.default_rng(seed).normal(size=(dimensions, dimensions))
    q, r = np.linalg.qr(gaussian)
    quantiser = Quantiser(centroid, q * np.sign(r.diagonal()))

    @F.arrow_udf("bits binary, scale double, error double")
    def encode(embeddings: pa.Array) -> pa.Array:
        bits, scale, error = quantiser.encode(_to_matrix(embeddings, dimensions))
        packed = pa.array([row.tobytes() for row in bits], pa.binary())
        return pa.StructArray.from_arrays(
            [packed, scale, error], type=_QUANTISED_VECTOR_TYPE
        )

    return BitIndex(
        quantiser,
        materialize(with_struct_fields(valid_vectors, encode("embedding"))),
        size,
    )


def search(
    index: BitIndex,
    queries: DataFrame,
    k: int,
    *,
    confidence: float = 2.5,
    exclude_self: bool = True,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Scores are exact inner products in double precision, and ties go to the smaller id. A vector is
    scored if its estimate plus ``confidence`` standard errors could place it in the top ``k``. At
    2.5, a vector at the cutoff is missed about once in 160 times, and nearer vectors less often.

    ``queries`` is cleaned like the indexed table: vectors the index would drop produce no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    quantiser = index.quantiser
    queries = _clean_vectors(queries).filter(
        F.size("embedding") == len(quantiser.centre)
    )
    index_blocks, query_blocks = (
        max(_MIN_BLOCKS, math.ceil(num_rows / block_rows))
        for num_rows in (index.size, queries.count())
    )
    tile_count = index_blocks * query_blocks

    def group_by_tile(
        df: DataFrame, num_blocks: int, stride: int, tile_offsets: range
    ) -> GroupedData:
        """Hash-partition ``df`` into blocks and replicate each across its row or column of tiles."""
        first_tile = F.pmod(F.hash("vec_id"), F.lit(num_blocks)) * stride
        tiles = F.explode(
            F.sequence(
                first_tile, first_tile + tile_offsets[-1], F.lit(tile_offsets.step)
            )
        )
        return (
            df.withColumn("tile", tiles)
            .repartitionById(tile_count, "tile")
            .groupBy("tile")
        )

    def search_tile(entries: pa.Table, query_table: pa.Table) -> pa.Table:
        return _search_tile(
            quantiser, entries, query_table, k, confidence, exclude_self
        )

    candidates = (
        group_by_tile(index.entries, index_blocks, query_blocks, range(query_blocks))
        .cogroup(
            group_by_tile(queries, query_blocks, 1, range(0, tile_count, query_blocks))
        )
        .applyInArrow(search_tile, "query_id long, vec_id long, score double")
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(rank_window).alias("rank")
    top_k = candidates.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )
    return top_k.sortWithinPartitions("query_id", "rank")


def _search_tile(
    quantiser: Quantiser,
    entries: pa.Table,
    query_table: pa.Table,
    k: int,
    confidence: float,
    exclude_self: bool,
) -> pa.Table:
    batches = []
    if len(entries) and len(query_table):
        ids = entries["vec_id"].to_numpy()
        vectors = _to_matrix(entries["embedding"], len(quantiser.centre))
        queries = _to_matrix(query_table["embedding"], len(quantiser.centre))
        bits = np.frombuffer(b"".join(entries["bits"].to_pylist()), np.uint8).reshape(
            len(ids), -1
        )
        margins = confidence * entries["error"].to_numpy()
        estimates = quantiser.estimates(bits, entries["scale"].to_numpy(), queries)
        query_ids = query_table["vec_id"].to_numpy()
        for query_id, query, estimate in zip(
            query_ids, queries, estimates, strict=True
        ):
            upper_bounds = estimate + margins * np.linalg.norm(query)
            # Fetch k + 1 results because one may be the query itself.
            indices, scores = _rerank(vectors, query, upper_bounds, k + 1)
            order = np.lexsort((ids[indices], -scores))
            top_k = (order[ids[indices[order]] != query_id] if exclude_self else order)[
                :k
            ]
            columns = [
                np.full(len(top_k), query_id),
                ids[indices[top_k]],
                scores[top_k],
            ]
            batches.append(pa.record_batch(columns, _SEARCH_RESULT_SCHEMA))
    return pa.Table.from_batches(batches, _SEARCH_RESULT_SCHEMA).combine_chunks()


def _rerank(
    vectors: np.ndarray, query: np.ndarray, upper_bounds: np.ndarray, num_results: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and exact scores for a superset of the top ``num_results`` vectors.

    The rows with the highest ``upper_bounds`` are scored first to set a threshold. Other rows are
    scored only if their upper bound reaches it.
    """
    num_candidates = min(len(upper_bounds), _CANDIDATES_PER_RESULT * num_results)
    top_candidates = np.argpartition(upper_bounds, -num_candidates)[-num_candidates:]
    threshold = np.sort(_scores(vectors, top_candidates, query))[-num_results:][0]
    is_candidate = upper_bounds >= threshold
    is_candidate[top_candidates] = True
    indices = np.flatnonzero(is_candidate)
    scores = _scores(vectors, indices, query)
    return indices[scores >= threshold], scores[scores >= threshold]


def _scores(vectors: np.ndarray, indices: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute the inner products of the selected vectors with ``query``.

    Unlike a matrix product, ``einsum`` rounds every row identically, so equal vectors tie exactly.
    """
    return np.einsum("ij,j->i", vectors.take(indices, axis=0), query)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return pc.list_flatten(embeddings).to_numpy().astype(float).reshape(-1, dimensions)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(component: Column) -> Column:
        return F.abs(component) < float("inf")

    is_valid = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda value: value != 0
    )
    df = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    return materialize(
        max_row_per_key(df.filter(F.isnotnull("vec_id") & is_valid), ["vec_id"])
    )
