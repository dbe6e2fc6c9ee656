"""Whitening, clustering and license scans against brute force, with odd rows. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from runwatch.llm import clustering, license_texts, licenses, singular, whitening
from runwatch.llm.vectors import LARGEST

SCHEMA = "vec_id long, embedding array<float>, id string, x int, cluster string, size int"
ODD = [None, [None] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [], [1.0]]


def vectors(spark, rows):
    """Rows of (vec_id, embedding) with further columns whose names operators use inside."""
    return spark.createDataFrame([(*row, "a", 1, "b", 2) for row in rows], SCHEMA)


@pytest.mark.parametrize("kind", ["random", "deficient", "ties", "graded", "diagonal", "zero"])
def test_singular_values_and_vectors(kind):
    rng = np.random.default_rng(1)
    m = rng.normal(size=(20, 20))
    if kind == "deficient":
        m[:, 3], m[:, 4] = 0, m[:, 5]
    elif kind == "ties":
        m = np.linalg.qr(m)[0] * np.repeat([5.0, 3, 1, 0.5], 5)
    elif kind == "graded":
        m = np.linalg.qr(m)[0] * 10.0 ** -np.arange(20.0) ** 0.8
    elif kind in ("diagonal", "zero"):
        m = np.diag([3.0, 3, 2, 2, 1] * 4) * (kind != "zero")
    values, v = singular.right_singular(m, 12)
    exact = np.linalg.svd(m)[1] ** 2
    assert len(values) == (0 if kind == "zero" else 12)
    assert np.allclose(values, exact[: len(values)], rtol=1e-9)
    assert np.allclose(v.T @ v, np.eye(len(values)), atol=1e-9)
    assert np.allclose(m.T @ (m @ v), v * values, atol=1e-12 * max(exact[0], 1))


def test_whitening_equals_a_plain_eigenvalue_solution(spark):
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(300, 8)) @ rng.normal(size=(8, 8)) + 5).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    copies = [(1000 + i, rows[7][1]) for i in range(200)]
    found = whitening.whiten(vectors(spark, rows + copies + [(None, rows[3][1])] + [(-1, v) for v in ODD]), components=5).collect()
    grid = np.floor(64 * x.astype(float)).astype(int)
    fit = np.unique(grid, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    variance, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    variance, directions = variance[::-1], directions[:, ::-1]
    assert len(found) == 501 * 5 and {r["vec_id"] for r in found} == {*range(300), *range(1000, 1200), None}
    for c in range(5):
        own = {r["vec_id"]: r for r in found if r["component"] == c + 1}
        expected = (grid - sums / n) @ directions[:, c] / np.sqrt(variance[c])
        got = np.array([own[i]["whitened"] for i in range(300)])
        assert np.allclose(got, expected * np.sign(got[0] * expected[0]), atol=1e-9)
        assert own[1005]["whitened"] == pytest.approx(own[7]["whitened"]) and own[None]["whitened"] == pytest.approx(own[3]["whitened"])
        assert all(r["deviation"] == ((n * grid[i] - sums) ** 2).sum() for i, r in own.items() if i is not None and i < 300)
        assert own[0]["explained"] == pytest.approx(variance[c] / variance.sum()) and own[0]["n"] == n
        assert own[0]["identity_error"] < 1e-9


def test_whitening_of_few_and_huge_vectors(spark):
    assert whitening.whiten(vectors(spark, [])).count() == 0
    assert whitening.whiten(vectors(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    found = whitening.whiten(vectors(spark, [(i, [i * 3e38 / 9, 1.0]) for i in range(9)] + [(9, [0.0, 0.0])])).collect()
    assert {r["component"] for r in found} == {1, 2} and all(np.isfinite(r["whitened"]) for r in found)


def slow_clusters(rows, clusters, rounds):
    x = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows}
    first = sorted(x, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centres = [x[i] for i in first]
    near = lambda v: min((int(((v - c) ** 2).sum()), k) for k, c in enumerate(centres))
    for _ in range(rounds):
        groups = [[v for v in x.values() if near(v)[1] == k] for k in range(len(centres))]
        centres = [np.sum(g, axis=0) // len(g) if g else c for g, c in zip(groups, centres)]
    return {i: near(v)[::-1] for i, v in x.items()}, [c.tolist() for c in centres]


@pytest.mark.parametrize("components", [7, 8])
def test_clusters_equal_a_plain_solution(spark, monkeypatch, components):
    monkeypatch.setattr(clustering, "CHUNK_ROWS", 40)
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=components).round(1).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[5][1]) for i in range(100)]
    odd = [(-1, v) for v in ODD] + [(-2, [1.0] * 9)]
    assigned, centroids = clustering.cluster(vectors(spark, rows + odd), clusters=6, rounds=3, components=components)
    expected = slow_clusters(rows, 6, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in assigned.collect()} == expected[0]
    assert centroids == expected[1]


def test_clusters_of_few_and_huge_vectors(spark):
    assigned, centroids = clustering.cluster(vectors(spark, []), components=2)
    assert assigned.count() == 0 and centroids == []
    rows = [(1, [3e38, -3e38]), (1, [3e38, -3e38]), (2, [0.0, 0.0]), (None, [1.0, 0.0])]
    assigned, centroids = clustering.cluster(vectors(spark, rows), components=2)
    assert len(centroids) == 3 and centroids[0] == [LARGEST, -LARGEST] or centroids[-1] == [LARGEST, -LARGEST]
    assert assigned.count() == 4 and assigned.filter("vec_id is null").first()["distance"] == 64**2 // 4


def documents(spark, texts):
    rows = [(i, t, "a", 1, "b") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key string, template int, spans string")


def test_phrases_are_found_at_every_place(spark, monkeypatch):
    monkeypatch.setattr(licenses, "PIECE_WORDS", 50)
    rng = np.random.default_rng(8)
    parts = ["MIT", "license", "-", " ", " ", " ", "Apache", "general", "public", "é", "the", " ", "permit"]
    texts = ["".join(rng.choice(parts, 400)) for _ in range(60)] + [None, "", " \n", "mit license " * 3000, "MIT LICENSE", "MIT"]
    phrases = [text for _, text in license_texts.PHRASES]
    found = {r["doc_id"]: r for r in licenses.find_licenses(documents(spark, texts + texts[:5]), phrases).collect()}
    assert len(found) == len(texts) + 5
    for i, text in enumerate(texts):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        expected = sorted(
            (at, number) for number, phrase in enumerate(phrases) for at in range(len(own)) if own[at : at + len(phrase.split())] == phrase.lower().split()
        )
        assert [(p["start"], p["template"]) for p in found[i]["found"]] == expected and found[i]["n_words"] == len(own)
    assert licenses.find_licenses(documents(spark, []), phrases).count() == 0
    assert licenses.find_licenses(documents(spark, ["a", None]), ["", "?"]).count() == 2


def test_edited_license_texts_are_found(spark):
    templates = license_texts.templates()
    text = dict(license_texts.TEXTS)["mit"]
    own = text.split()
    edited = own[:10] + ["really", "truly"] + own[10:60] + own[63:100] + ["other"] + own[101:]
    before = ["word"] * 33
    texts = [" ".join(before + edited + before), text + " " + text, " ".join(own[:80]), "Licensed under CC BY-NC 4.0.", "Licensed under CC BY 5.0"]
    found = {r["doc_id"]: r["found"] for r in licenses.find_licenses(documents(spark, texts), [t for _, t in templates]).collect()}
    (span,) = found[0]
    size = len(licenses.words(text))
    assert templates[span["template"]][0] == "mit" and (span["start"], span["end"]) == (33, 33 + len(licenses.words(" ".join(edited))))
    assert span["similarity"] == pytest.approx(1 - 6 / size, abs=0.01)
    assert [(p["start"], p["end"], p["similarity"]) for p in found[1]] == [(0, size, 1.0), (size, 2 * size, 1.0)]
    assert found[2] == [] and [templates[p["template"]][0] for p in found[3]] == ["cc-by-nc-4.0"] and found[4] == []


def test_alignment_equals_a_plain_search():
    rng = np.random.default_rng(9)
    for _ in range(60):
        template, region = ([bytes([c]) for c in rng.choice(list(b"abcd"), n)] for n in (6, 12))

        def distance(part):
            row = list(range(len(part) + 1))
            for i, word in enumerate(template):
                new = [i + 1]
                for j, other in enumerate(part):
                    new.append(min(row[j] + (word != other), row[j + 1] + 1, new[-1] + 1))
                row = new
            return row[-1]

        edits, start, end = licenses.aligned(template, region)
        best = min(distance(region[a:b]) for a in range(13) for b in range(a, 13))
        assert edits == best == distance(region[start:end])
