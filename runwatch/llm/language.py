"""Language identification by the nearest of several centroids per language.

Texts become TF-IDF vectors of hashed n-grams of two and three UTF-8 bytes, normalised to length
one. Each language's training texts are clustered into a few centroids, so that a language may
have distinct registers; a text belongs to the language of its nearest centroid by cosine.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runwatch.llm.batches import map_lists
from runwatch.llm.storage import broadcast_if_small, stored

DIMENSIONS = 8192
UNKNOWN = "und"
PIECE_BYTES = 1 << 20
# Of a language's training texts this share lies farther from its centroids than the distance accepted.
REJECTED_SHARE = 0.01
# ASCII digits, punctuation and control characters separate words; other bytes stand for themselves.
BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def ngram_counts(text: str | None) -> np.ndarray:
    """How often each hashed n-gram occurs in the whole text, in lower case."""
    data = f" {text or ''} ".lower().encode("utf-8", "surrogatepass").translate(BYTES)
    counts = np.zeros(DIMENSIONS, np.int64)
    for at in range(0, len(data), PIECE_BYTES):
        b = np.frombuffer(data[at : at + PIECE_BYTES + 2], np.uint8).astype(np.uint32)
        last = at + PIECE_BYTES >= len(data)
        pair = (b[:-1] * 257 + b[1:])[: None if last else PIECE_BYTES]
        triple = (b[:-2] * 65793 + b[1:-1] * 257 + b[2:])[:PIECE_BYTES]
        for codes in (pair, triple + 70001):
            counts += np.bincount((codes * np.uint32(2654435769)) >> np.uint32(19), minlength=DIMENSIONS)
    return counts


def vector(text: str | None, idf: np.ndarray) -> np.ndarray:
    """The normalised TF-IDF vector of a text; zero for a text without known n-grams."""
    v = (np.log1p(ngram_counts(text)) * idf).astype(np.float32)
    return v / (np.linalg.norm(v) or 1)


def inverse_document_frequency(texts: DataFrame) -> np.ndarray:
    """IDF of every dimension over all rows of ``texts`` (text)."""

    def count(batches):
        total, n = np.zeros(DIMENSIONS, np.int64), 0
        for (texts,) in batches:
            for text in texts:
                total += ngram_counts(text) > 0
            n += len(texts)
        # The last row counts the texts.
        yield np.arange(DIMENSIONS + 1), np.append(total, n)

    counts = map_lists(texts.select("text"), count, "dimension long, n long").groupBy("dimension").agg(F.sum("n").alias("n"))
    found = np.zeros(DIMENSIONS + 1)
    for row in counts.collect():  # one row per dimension
        found[row["dimension"]] = row["n"]
    return np.where(found[:-1] > 0, np.log((1 + found[-1]) / (1 + found[:-1])) + 0.1, 0)


def train(labelled: DataFrame, per_language: int = 400, clusters: int = 4) -> dict:
    """Centroids from ``labelled`` (doc_id, text, lang), whose rows without text or lang are ignored.

    The document frequencies cover every labelled row. The centroids are fitted on at most
    ``per_language`` texts of each language, taken by a hash of their id.
    """
    labelled = labelled.filter("text is not null and lang is not null")
    idf = inverse_document_frequency(labelled)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labelled.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
    chosen = chosen.filter(F.col("place") <= per_language).select("doc_id", "lang").distinct()
    chosen = broadcast_if_small(stored(chosen, "language-sample"))

    def fit(table: pa.Table) -> pa.Table:
        texts = sorted(table["text"].to_pylist())[: 2 * per_language]  # repeated ids may bring more rows
        x = np.array([vector(t, idf) for t in texts])
        # Texts that took no part in fitting tell how far a text of the language may lie.
        fitted, apart = (x, x) if len(x) < 20 else (x[::2], x[1::2])
        near = np.quantile((apart @ centroids(fitted, clusters).T).max(axis=1), REJECTED_SHARE)
        centres, lang = centroids(x, clusters), table["lang"][0].as_py()
        return pa.table({"lang": [lang] * len(centres), "centre": centres.tolist(), "least": [near] * len(centres)}).cast(
            pa.schema([("lang", pa.string()), ("centre", pa.list_(pa.float32())), ("least", pa.float64())])
        )

    rows = labelled.join(chosen, ["doc_id", "lang"], "left_semi").select("lang", "text")
    found = rows.groupBy("lang").applyInArrow(fit, "lang string, centre array<float>, least double").collect()
    found = sorted(found, key=lambda r: r["lang"])
    return {
        "idf": idf,
        "langs": [r["lang"] for r in found],
        "least": [r["least"] for r in found],
        "centres": np.array([r["centre"] for r in found], np.float32).reshape(-1, DIMENSIONS),
    }


def centroids(x: np.ndarray, clusters: int) -> np.ndarray:
    """Spherical k-means from spread-out first centres; clusters that end up empty are dropped."""
    centres = x[:1]
    while len(centres) < min(clusters, len(x)):  # next: the text that is farthest from all so far
        centres = np.vstack([centres, x[np.argmin((x @ centres.T).max(axis=1))]])
    for _ in range(20):
        near = (x @ centres.T).argmax(axis=1)
        sums = np.array([x[near == i].sum(axis=0) for i in np.unique(near)])
        moved = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        if moved.shape == centres.shape and np.allclose(moved, centres):
            break
        centres = moved
    return centres


def identify(docs: DataFrame, model: dict) -> DataFrame:
    """The language of every whole text.

    Returns doc_id, lang_pred, score (cosine with the nearest centroid, 0 to 1) and near: false where
    the text is farther from the language than nearly all of its training texts were, so that it is
    probably in none of the learned ones. A text that is null or has no letter gives ``und`` with
    score 0. Only the text counts; a repeated row gives a repeated result. Without any learned
    language everything is ``und``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a few centroids a language

    def run(batches):
        idf, langs, least, centres = (shared.value[k] for k in ("idf", "langs", "least", "centres"))
        for ids, texts in batches:
            found = []
            for text in texts:
                if not langs or text is None or not any(map(str.isalpha, text)):
                    found.append((UNKNOWN, 0.0, False))
                    continue
                near = centres @ vector(text, idf)
                best = int(near.argmax())
                found.append((langs[best], min(1.0, max(0.0, float(near[best]))), bool(near[best] >= least[best])))
            yield ids, *([f[i] for f in found] for i in range(3))

    kind = f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double, near boolean"
    return map_lists(docs.select("doc_id", "text"), run, kind)
