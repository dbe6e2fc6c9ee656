"""Exact centroid clustering over dictionaries of subvectors.

Vectors are cut into blocks of a few components. On an integer grid few different subvectors occur
in a block, so each stored chunk of vectors keeps them in a dictionary and the vectors as codes, as
columnar files do. A round computes the distance of every dictionary entry to every centroid once;
a vector's distances are sums of those of its codes. New centroids are sums over dictionaries too,
weighted by how often each cluster uses an entry. All numbers are integers, so nothing is rounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.llm.storage import stored
from runwatch.llm.vectors import grid_vectors, lists, matrices

CHUNK_ROWS = 16_384
BLOCK = 2
CHUNK = "ids array<long>, codes array<int>, sizes array<int>, entries array<int>"


def encoded(vectors: DataFrame) -> DataFrame:
    """``vectors`` (id, x) in stored chunks: ids, codes, and the entries of each block's dictionary."""

    def chunk(ids: list[pa.Array], parts: list[np.ndarray]) -> pa.RecordBatch:
        x = np.vstack(parts)
        codes, entries = np.zeros((len(x), -(-x.shape[1] // BLOCK)), np.int32), []
        for b in range(codes.shape[1]):
            own, codes[:, b] = np.unique(x[:, b * BLOCK : (b + 1) * BLOCK], axis=0, return_inverse=True)
            entries.append(own)
        sizes = np.array([[len(own) for own in entries]])
        flat = np.concatenate([own.ravel() for own in entries])[None, :]
        ids = pa.ListArray.from_arrays([0, len(x)], pa.concat_arrays(ids))
        columns = [ids, *(lists(m.astype(np.int32), pa.int32()) for m in (codes.reshape(1, -1), sizes, flat))]
        return pa.RecordBatch.from_arrays(columns, ["ids", "codes", "sizes", "entries"])

    def run(batches):
        ids, parts, held = [], [], 0
        for batch in batches:
            for rows, x in matrices(batch, "x"):
                ids.append(batch["id"].take(pa.array(rows)))
                parts.append(x)
                held += len(x)
            if held >= CHUNK_ROWS:
                yield chunk(ids, parts)
                ids, parts, held = [], [], 0
        if held:
            yield chunk(ids, parts)

    return stored(vectors.mapInArrow(run, CHUNK), "encoded-vectors")


def chunks(batches, centroids: np.ndarray) -> Iterator[tuple]:
    """For each chunk: ids, codes, dictionaries, and each vector's nearest centroid and squared distance."""
    length = centroids.shape[1]
    for batch in batches:
        for i in range(batch.num_rows):
            ids, codes, sizes, entries = (column[i].values for column in batch.columns)
            codes, sizes, entries = (a.to_numpy(zero_copy_only=False) for a in (codes, sizes, entries))
            codes = codes.reshape(len(ids), len(sizes))
            distance, dictionaries, start = np.zeros((len(ids), len(centroids)), np.int64), [], 0
            for b, size in enumerate(sizes):
                width = min(BLOCK, length - b * BLOCK)
                own = entries[start : start + size * width].astype(np.int64).reshape(size, width)
                start += size * width
                apart = own[:, None, :] - centroids[None, :, b * BLOCK : b * BLOCK + width]
                distance += (apart * apart).sum(axis=2)[codes[:, b]]
                dictionaries.append(own)
            nearest = distance.argmin(axis=1)  # the first of equal ones
            yield ids, codes, dictionaries, nearest, distance[np.arange(len(ids)), nearest]


def moved(data: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of the vectors nearest to each, rounded down."""
    k, length = centroids.shape

    def sums(batches):
        total = np.zeros((k, length + 1), np.int64)
        for ids, codes, dictionaries, nearest, _ in chunks(batches, centroids):
            total[:, -1] += np.bincount(nearest, minlength=k)
            for b, own in enumerate(dictionaries):
                uses = np.bincount(nearest * len(own) + codes[:, b], minlength=k * len(own)).reshape(k, -1)
                total[:, b * BLOCK : b * BLOCK + own.shape[1]] += uses @ own
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k)), lists(total, pa.int64())], ["cluster", "sums"])

    parts = data.mapInArrow(sums, "cluster long, sums array<long>").select("cluster", F.posexplode("sums").alias("at", "n"))
    total = np.zeros((k, length + 1), object)
    for row in parts.groupBy("cluster", "at").agg(F.sum(F.col("n").cast("decimal(38,0)")).alias("n")).collect():
        total[row["cluster"], row["at"]] = int(row["n"])  # one number for each component of each centroid
    new = [row[:-1] // row[-1] if row[-1] else old for row, old in zip(total, centroids)]
    return np.array(new, np.int64).reshape(k, length)


def cluster(
    vectors: DataFrame,
    clusters: int = 16,
    rounds: int = 3,
    components: int = 64,
    steps: int = 64,
    seed: int = 1,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, list[list[int]]]:
    """Assign every vector to the nearest of some centroids that are moved ``rounds`` times.

    Components are taken in whole steps of 1/``steps``, rounded down, and centroids are kept on
    the same grid. The first centroids are the vectors whose id comes first by the SHA-256 of
    ``seed:id``. Returns the vectors as vec_id, cluster and distance (squared), and the final centroids.

    Only vectors of exactly ``components`` finite components take part. Ties go to the centroid of
    the smaller number, and a centroid without vectors stays where it is. Rows without an id are
    assigned but never start a cluster; repeated rows count each time. With fewer vectors than
    clusters there are fewer clusters. Other columns are ignored.
    """
    rows = grid_vectors(vectors, steps, id_col, vector_col).filter(F.size("x") == components)
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.filter("id is not null").orderBy(place, "x").limit(clusters).collect()
    centroids = np.array([row["x"] for row in first], np.int64).reshape(-1, components)
    kind = "vec_id long, cluster int, distance long"
    if not first:
        return rows.sparkSession.createDataFrame([], kind), []
    data = encoded(rows)
    for _ in range(rounds):
        centroids = moved(data, centroids)

    def assign(batches):
        for ids, _, _, nearest, distance in chunks(batches, centroids):
            columns = [ids, pa.array(nearest.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return data.mapInArrow(assign, kind), centroids.tolist()
