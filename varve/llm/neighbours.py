"""Exact k-nearest-neighbour search by cosine similarity, using a block matrix join on int8 codes.

Queries and corpus are hash-partitioned into blocks of bounded size, and each pair of blocks is
cogrouped. Within a group, int8 dot products estimate each cosine to within the quantisation errors
of the two vectors. A pair is rescored in double precision and pushed to its query's top-k heap only
if its upper bound reaches the query's k-th best lower bound. The bounds always hold, so pruning
never drops a true neighbour.
"""

import heapq
from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from varve.llm.tasks import prepare_session

BLOCK_VALUES = 1 << 22

_TILE_QUERIES = 256
_TILE_CANDIDATES = 4_096
_MAX_QUANTISED_VALUE = 127
# Allows for float32 rounding error in the estimates and bounds.
_ROUNDING_TOLERANCE = 1e-5
_NEIGHBOUR_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "query_key": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


def find_nearest_neighbours(
    queries: DataFrame, corpus: DataFrame, k: int, block_values: int = BLOCK_VALUES
) -> DataFrame:
    """Return the ``k`` nearest corpus rows for each query.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. A query never
    matches its own id, and ties are broken by the lower id. Rows are skipped if the id or vector is
    null, or if the vector is empty, zero, or has a null or non-finite component. Only vectors of
    the same dimension are compared. Exact duplicate rows are deduplicated, but different vectors
    that share an id are treated separately. The result is empty if either input is empty.

    Args:
        block_values: Approximate number of vector components per block. Each table is shuffled
            once per block of the other, so set this as high as task memory allows.

    Returns:
        ``query_id``, a 1-based ``rank``, ``vec_id``, and the cosine similarity as ``score``.
    """
    spark = corpus.sparkSession
    query_blocks = _block_count(queries, block_values)
    cores = spark.sparkContext.defaultParallelism
    corpus_blocks = max(
        _block_count(corpus, block_values), ceil(4 * cores / query_blocks)
    )
    left = _replicate_across_blocks(
        queries, "query_block", query_blocks, "corpus_block", corpus_blocks
    )
    right = _replicate_across_blocks(
        corpus, "corpus_block", corpus_blocks, "query_block", query_blocks
    )
    block_cols = ["query_block", "corpus_block"]

    def search(query_block: pa.Table, corpus_block: pa.Table) -> pa.Table:
        return _search_blocks(query_block, corpus_block, k)

    prepare_session(spark)
    block_pairs = left.groupBy(block_cols).cogroup(right.groupBy(block_cols))
    candidates = block_pairs.applyInArrow(search, from_arrow_schema(_NEIGHBOUR_SCHEMA))
    rank_window = Window.partitionBy("query_id", "query_key").orderBy(
        F.desc("score"), "vec_id"
    )
    rank = F.row_number().over(rank_window).alias("rank")
    return candidates.select("query_id", rank, "vec_id", "score").where(
        F.col("rank") <= k
    )


class Codes(NamedTuple):
    """Unit vectors quantised as int8 ``values`` times ``scale``, with a per-vector L2 ``error``."""

    values: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "Codes":
        """Normalise each row to unit length and quantise it to int8."""
        unit = vectors / _norms(vectors)[:, None]
        scale = np.abs(unit).max(axis=1) / _MAX_QUANTISED_VALUE
        values = np.rint(unit / scale[:, None]).astype(np.int8)
        error = _norms(unit - values * scale[:, None])
        return cls(values, scale.astype(np.float32), error.astype(np.float32))

    def rows(self, row_slice: slice) -> "Codes":
        """Return the codes for a slice of the vectors."""
        return Codes(*(column[row_slice] for column in self))

    def cosine_bounds(self, other: "Codes") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the pairwise cosine similarities."""
        # NumPy has no int8 matmul kernel, so use a float type that holds the products exactly.
        dtype = (
            np.float32
            if self.values.shape[1] * _MAX_QUANTISED_VALUE**2 < 1 << 24
            else np.float64
        )
        estimate = self.values.astype(dtype) @ other.values.astype(dtype).T
        estimate *= np.outer(self.scale, other.scale)
        margin = np.outer(1 + self.error, other.error) + (
            self.error[:, None] + _ROUNDING_TOLERANCE
        )
        return estimate - margin, estimate + margin


def _block_count(vectors: DataFrame, block_values: int) -> int:
    total_values = vectors.agg(F.sum(F.array_size("embedding"))).first()[0]
    return ceil((total_values or 1) / block_values)


def _replicate_across_blocks(
    vectors: DataFrame, block_col: str, blocks: int, other_col: str, other_blocks: int
) -> DataFrame:
    """Hash each distinct row to a block and replicate it once per block of the other table."""
    # Alias the columns to avoid ambiguity when both sides of the cogroup come from the same table.
    rows = vectors.selectExpr("bigint(vec_id) AS id", "embedding AS vector")
    return (
        rows.where("id IS NOT NULL AND array_size(vector) > 0")
        .distinct()
        .withColumn("key", F.xxhash64("id", "vector"))
        .withColumn(block_col, F.pmod("key", F.lit(blocks)).cast("int"))
        .withColumn(other_col, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))))
    )


def _search_blocks(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    results = []
    for dim in pc.unique(pc.list_value_length(queries["vector"])).to_pylist():
        query_ids, keys, query_vectors = _extract_valid_vectors(queries, dim)
        ids, _, vectors = _extract_valid_vectors(corpus, dim)
        candidates = _limit_duplicate_vectors(ids, vectors, k + 1)
        heaps = _iter_top_k_heaps(
            query_ids, query_vectors, ids[candidates], vectors[candidates], k
        )
        for query_id, key, heap in zip(query_ids.tolist(), keys.tolist(), heaps):
            results += [
                (query_id, key, -negated_id, score) for score, negated_id in heap
            ]
    return pa.table(
        list(zip(*results)) or [[]] * len(_NEIGHBOUR_SCHEMA), schema=_NEIGHBOUR_SCHEMA
    )


def _extract_valid_vectors(
    rows: pa.Table, dim: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ids, keys and rescaled vectors for the finite, non-zero vectors of length ``dim``."""
    rows = rows.filter(pc.equal(pc.list_value_length(rows["vector"]), dim))
    vectors = (
        pc.list_flatten(rows["vector"]).cast(pa.float64()).to_numpy().reshape(-1, dim)
    )
    max_abs = np.abs(vectors).max(axis=1)
    is_valid = np.isfinite(max_abs) & (max_abs > 0)
    # Scaling by a power of two preserves cosines exactly and prevents overflow when squaring.
    scaled = np.ldexp(vectors[is_valid], -np.frexp(max_abs[is_valid])[1][:, None])
    return rows["id"].to_numpy()[is_valid], rows["key"].to_numpy()[is_valid], scaled


def _limit_duplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray, limit: int
) -> np.ndarray:
    """Return candidate row indices, keeping the ``limit`` lowest ids among identical vectors."""
    as_bytes = vectors.view(f"V{vectors.shape[1] * vectors.itemsize}").ravel()
    _, groups = np.unique(as_bytes, return_inverse=True)
    order = np.lexsort((ids, groups))
    return order[
        np.arange(len(order)) - np.searchsorted(groups[order], groups[order]) < limit
    ]


def _iter_top_k_heaps(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Iterator[list[tuple[float, int]]]:
    """Yield a min-heap of the top ``k`` ``(score, -id)`` pairs for each query."""
    query_codes = Codes.of(queries)
    codes = Codes.of(vectors)
    query_norms = _norms(queries)
    norms = _norms(vectors)
    for rows in _iter_slices(len(queries), _TILE_QUERIES):
        heaps = [[] for _ in query_ids[rows]]
        thresholds = np.full(len(heaps), -2, np.float32)
        for columns in _iter_slices(len(vectors), _TILE_CANDIDATES):
            lower, upper = query_codes.rows(rows).cosine_bounds(codes.rows(columns))
            is_self_match = query_ids[rows, None] == ids[columns]
            lower[is_self_match] = upper[is_self_match] = -np.inf
            if lower.shape[1] >= k:
                thresholds = np.maximum(
                    thresholds, np.partition(lower, -k, axis=1)[:, -k]
                )
            is_candidate = upper >= thresholds[:, None]
            for row in np.flatnonzero(is_candidate.any(axis=1)):
                query = rows.start + row
                indices = columns.start + np.flatnonzero(is_candidate[row])
                # Sum each row separately so identical vectors score the same in every tile.
                dot_products = (vectors[indices] * queries[query]).sum(axis=1)
                scores = dot_products / (norms[indices] * query_norms[query])
                _update_top_k(heaps[row], scores, ids[indices], k)
                if len(heaps[row]) == k:
                    thresholds[row] = heaps[row][0][0]
        yield from heaps


def _update_top_k(heap: list, scores: np.ndarray, ids: np.ndarray, k: int) -> None:
    top_k = np.lexsort((ids, -scores))[:k]
    for score, vec_id in zip(scores[top_k].tolist(), ids[top_k].tolist()):
        (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -vec_id))


def _iter_slices(total: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, total, size))


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))
