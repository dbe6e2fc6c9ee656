"""Whitening of embeddings through the singular values of the centred vectors.

Each task reduces its centred vectors to one triangular factor by QR decomposition, and factors are
stacked and reduced again until one is left. It has as many rows as vectors have components and the
same singular values and directions as all vectors together, without squaring them. The bidiagonal
solver in ``singular`` finds these, and the directions scaled to unit variance whiten the vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwatch.llm.singular import right_singular
from runwatch.llm.storage import stored
from runwatch.llm.vectors import grid_vectors, lists, matrices

# Factors are merged in two levels, the first in so many groups.
FACTOR_GROUPS = 64
OUTPUT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def added_up(parts: DataFrame, kind: str) -> dict[int, np.ndarray]:
    """The sum of the arrays in column ``part``, for each ``size``; a few numbers a length of vectors."""
    rows = parts.select("size", F.posexplode("part").alias("at", "value")).groupBy("size", "at")
    found: dict[int, dict] = {}
    for row in rows.agg(F.sum("value").cast(kind).alias("value")).collect():
        found.setdefault(row["size"], {})[row["at"]] = row["value"]
    return {size: np.array([values[i] for i in range(len(values))]) for size, values in found.items()}


def per_partition(df: DataFrame, run, kind: str) -> DataFrame:
    """(size, part): ``run`` reduces the matrices of one length in a partition, one after another, to one array."""
    value = pa.int64() if kind == "long" else pa.float64()

    def reduce(batches):
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in matrices(batch, "x"):
                held[x.shape[1]] = run(held.get(x.shape[1]), x)
        for size, part in held.items():
            group = TaskContext.get().partitionId() % FACTOR_GROUPS
            columns = [pa.array([size], pa.int32()), pa.array([group], pa.int32()), lists(part.reshape(1, -1), value)]
            yield pa.RecordBatch.from_arrays(columns, ["size", "group", "part"])

    return df.select("x").mapInArrow(reduce, f"size int, group int, part array<{kind}>")


def triangle(rows: np.ndarray) -> np.ndarray:
    """The square triangular factor of any number of rows."""
    r = np.linalg.qr(rows, mode="r")
    return np.vstack([r, np.zeros((rows.shape[1] - len(r), rows.shape[1]))])


def fit(distinct: DataFrame, components: int) -> dict[int, dict]:
    """For each length of vectors (column x): n, sums, explained shares, and the directions that whiten."""
    moments = per_partition(distinct, lambda held, x: np.append(x.sum(axis=0), len(x)) + (0 if held is None else held), "long")
    models = {size: {"n": int(m[-1]), "sums": m[:-1]} for size, m in added_up(moments, "long").items()}

    def centred_triangle(held, x):
        model = models[x.shape[1]]
        rows = centred(x, model)[0]
        return triangle(rows if held is None else np.vstack([held, rows]))

    def merge(table: pa.Table) -> pa.Table:
        size, group = table["size"][0].as_py(), table["group"][0].as_py()
        r = triangle(table["part"].combine_chunks().flatten().to_numpy().reshape(-1, size))
        columns = [pa.array([size], pa.int32()), pa.array([group], pa.int32()), lists(r.reshape(1, -1), pa.float64())]
        return pa.table(columns, ["size", "group", "part"])

    factors = per_partition(distinct.filter("size(x) > 0"), centred_triangle, "double")
    for keys in (["size", "group"], ["size"]):
        factors = factors.groupBy(*keys).applyInArrow(merge, factors.schema)
    for row in factors.collect():  # one small matrix a length
        size, model = row["size"], models[row["size"]]
        r = np.array(row["part"]).reshape(size, size) / np.sqrt(model["n"])
        values, directions = right_singular(r, components)
        model["explained"] = values / (r * r).sum()
        model["directions"] = directions / np.sqrt(values)
    return models


def centred(x: np.ndarray, model: dict) -> tuple[np.ndarray, np.ndarray]:
    """Vectors minus the mean, and n times that in whole numbers."""
    n, sums = model["n"], model["sums"]
    wide = n * max(int(np.abs(x).max(initial=0)), 1) >= 1 << 62  # exact beyond 64 bits too
    scaled = x.astype(object) * n - sums if wide else x * n - sums
    return scaled.astype(float) / n, scaled


def whiten(
    vectors: DataFrame, components: int = 16, steps: int = 64, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Every vector along the directions of largest variance, each scaled to unit variance.

    Components of vectors are taken in whole steps of 1/``steps``, rounded down. Mean and
    covariance cover each distinct vector once. Returns a row for each vector and direction:
    vec_id, component (from 1, by falling variance), n (distinct vectors), deviation (squared
    distance from the mean times n squared, exact; null beyond 64 bits), whitened, explained (the
    direction's share of all variance) and identity_error (how far the covariance of the whitened
    vectors is from the identity, measured on them).

    Null vectors and those with null or non-finite components are left out. Vectors are whitened
    with those of their own length; directions without variance are left out, so equal vectors
    give no rows. Repeated rows give repeated results, a null id stays null, and other columns are
    ignored.
    """
    rows = grid_vectors(vectors, steps, id_col, vector_col)
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    models = fit(distinct, components)

    def covariance(held, x):
        model = models[x.shape[1]]
        y = centred(x, model)[0] @ model["directions"]
        return (y.T @ y / model["n"]).ravel() + (0 if held is None else held)

    for size, total in added_up(per_partition(distinct.filter("size(x) > 0"), covariance, "double"), "double").items():
        k = len(models[size]["explained"])
        models[size]["error"] = float(np.abs(total.reshape(k, k) - np.eye(k)).max(initial=0))

    def project(batches):
        for batch in batches:
            for at, x in matrices(batch, "x"):
                model = models[x.shape[1]]
                k = len(model.get("explained", ()))
                if not k:
                    continue
                rows, scaled = centred(x, model)
                near = (scaled.astype(float) ** 2).sum(axis=1)
                exact = scaled if near.max() < 2**62 else scaled.astype(object)
                deviation = [d if d < 1 << 63 else None for d in (exact * exact).sum(axis=1).tolist()]
                ids = batch["id"].take(pa.array(np.repeat(at, k)))
                columns = [
                    ids, np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), np.full(len(ids), model["n"]),
                    pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), k))),
                    (rows @ model["directions"]).ravel(), np.tile(model["explained"], len(x)), np.full(len(ids), model["error"]),
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], OUTPUT.replace(",", "").split()[::2])

    return rows.mapInArrow(project, OUTPUT)
