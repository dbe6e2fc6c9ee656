"""Exact nearest neighbours by a block matrix join.

Queries and candidates are cut into blocks and every pair of blocks is one tile. Inside a tile the
vectors are quantised to int8 and one integer matrix product gives every distance with a bound on
its quantisation error. Only pairs whose lower bound reaches the k-th smallest upper bound are
recomputed in double precision. Tiles keep k rows a query, which heaps merge.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
PRODUCT_ROWS = 256
# An int8 dot product over at most this many components is exact in float32.
FLOAT32_EXACT_DIMENSIONS = 1040

FOUND = "query_id long, vec_id long, score double"


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of rows with an id and a finite, non-zero vector without null components."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).filter(
        F.col("id").isNotNull()
        & F.col("vector").isNotNull()
        & F.coalesce(finite, F.lit(False))
        & F.exists(F.col("vector"), lambda x: x != 0)
    )


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` candidates at the smallest Euclidean distance from every query.

    Returns query_id, rank (from 1), vec_id and score (the distance of the original vectors in
    double precision), nearest first, equal distances by smaller vec_id. A candidate with the
    query's own id is left out. Queries with fewer than ``k`` candidates return all of them.
    Null, zero and non-finite vectors take no part, vectors are compared with those of their own
    length only, and rows that repeat an id count once. Other columns are ignored.
    """
    q, c = usable_vectors(queries, id_col, vector_col), usable_vectors(candidates, id_col, vector_col)
    q_blocks, c_blocks = (max(1, math.ceil(df.count() / BLOCK_ROWS)) for df in (q, c))
    keys, zero = ["size", "q_block", "c_block"], F.lit(0).cast("long")
    q = q.select(
        F.size("vector").alias("size"),
        F.pmod(F.xxhash64("id"), F.lit(q_blocks)).alias("q_block"),
        F.explode(F.sequence(zero, F.lit(c_blocks - 1).cast("long"))).alias("c_block"),
        "id",
        "vector",
    )
    c = c.select(
        F.size("vector").alias("size"),
        F.explode(F.sequence(zero, F.lit(q_blocks - 1).cast("long"))).alias("q_block"),
        F.pmod(F.xxhash64("id"), F.lit(c_blocks)).alias("c_block"),
        "id",
        "vector",
    )

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        block = right["c_block"][0].as_py() if right.num_rows else 0
        found = list(tile_neighbours(*_matrix(left), *_matrix(right), k))
        ids, near, scores = zip(*found) if found else ((), (), ())
        return pa.table(
            {
                "query_id": pa.array(ids, pa.int64()),
                "vec_id": pa.array(near, pa.int64()),
                "score": pa.array(scores, pa.float64()),
                "part": pa.array([block % math.isqrt(c_blocks)] * len(found), pa.int64()),
            }
        )

    def merge(table: pa.Table) -> pa.Table:
        rows = zip(table["score"].to_pylist(), table["vec_id"].to_pylist())
        best = heapq.nsmallest(k, rows)
        query = table["query_id"][0].as_py()
        return pa.table(
            {
                "query_id": pa.array([query] * len(best), pa.int64()),
                "vec_id": pa.array([i for _, i in best], pa.int64()),
                "score": pa.array([s for s, _ in best], pa.float64()),
                "rank": pa.array(range(1, len(best) + 1), pa.int32()),
            }
        )

    tiles = q.groupBy(*keys).cogroup(c.groupBy(*keys)).applyInArrow(tile, FOUND + ", part long")
    # Two levels, so that no heap sees more than about the square root of the blocks.
    merged = tiles.groupBy("query_id", "part").applyInArrow(merge, FOUND + ", rank int")
    merged = merged.groupBy("query_id").applyInArrow(merge, FOUND + ", rank int")
    return merged.select("query_id", "rank", "vec_id", "score")


def tile_neighbours(q_ids, q, c_ids, c, k: int):
    """(query id, candidate id, distance) of each query's ``k`` nearest candidates in one tile."""
    if not len(q_ids) or not len(c_ids):
        return
    q_codes, q_scale, q_norm, q_error = quantise(q)
    c_codes, c_scale, c_norm, c_error = quantise(c)
    exact = np.float32 if q.shape[1] <= FLOAT32_EXACT_DIMENSIONS else np.float64
    c_codes = c_codes.astype(exact).T
    for at in range(0, len(q), PRODUCT_ROWS):
        rows = slice(at, at + PRODUCT_ROWS)
        dots = (q_codes[rows].astype(exact) @ c_codes).astype(np.float64)
        dots *= q_scale[rows, None] * c_scale
        near = np.sqrt(np.maximum(q_norm[rows, None] + c_norm - 2 * dots, 0))
        # The slack covers rounding in the norms, the product and the square root.
        slack = 1e-6 * (np.sqrt(q_norm[rows, None]) + np.sqrt(c_norm))
        bound = q_error[rows, None] + c_error + slack
        own = q_ids[rows, None] == c_ids
        upper, lower = np.where(own, np.inf, near + bound), np.where(own, np.inf, near - bound)
        limit = np.partition(upper, k - 1, axis=1)[:, k - 1] if len(c_ids) > k else np.full(len(upper), np.inf)
        for i in range(len(upper)):
            left = np.flatnonzero((lower[i] <= limit[i]) & ~own[i])
            gap = c[left] - q[at + i]
            score = np.sqrt((gap * gap).sum(axis=1))
            for s, j in heapq.nsmallest(k, zip(score.tolist(), c_ids[left].tolist())):
                yield int(q_ids[at + i]), j, s


def quantise(x: np.ndarray):
    """int8 codes, scales, squared norms of the quantised vectors and the lengths of what they lose."""
    scale = np.abs(x).max(axis=1) / 127
    scale[scale == 0] = 1  # components too small to divide by 127
    codes = np.rint(x / scale[:, None])
    kept = codes * scale[:, None]
    return codes.astype(np.int8), scale, (kept * kept).sum(axis=1), np.sqrt(((x - kept) ** 2).sum(axis=1))


def _matrix(table: pa.Table):
    """Ids and double-precision rows of one block, each id once (the smallest vector, if they differ)."""
    ids = table["id"].to_numpy()
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(ids), -1) if len(ids) else np.zeros((0, 1))
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*rows.T[::-1], ids))
        ids, rows = ids[order], rows[order]
        first = np.concatenate([[True], ids[1:] != ids[:-1]])
        ids, rows = ids[first], rows[first]
    return ids, rows
