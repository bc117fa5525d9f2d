"""Whitening, near-duplicate vectors and importance resampling against brute
force, on small rows made up for the tests."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelmetrics.llm import cells, neighbours, resampling, whitening

VECTORS = "vec_id long, embedding array<float>, weight string, node string"
NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def make_vectors(spark):
    def make(vectors):
        rows = [(i, v if v is None else [c if c is None else float(c) for c in v], "x", "y") for i, v in enumerate(vectors)]
        return spark.createDataFrame(rows, VECTORS)

    return make


def random_vectors(count, size=8, seed=3):
    return np.random.default_rng(seed).normal(size=(count, size)).astype(np.float32)


@pytest.mark.parametrize("weigh_copies", [True, False])
def test_whitened_vectors_match_a_dense_fit(make_vectors, weigh_copies):
    base = random_vectors(120)
    base[:, 7] = 0.5  # no variance
    vectors = np.concatenate([base, np.repeat(base[:1], 90, axis=0)])
    found = whitening.whiten(make_vectors([*vectors, None, [None] * 8, [NAN] * 8, [INF] * 8, []]), weigh_copies=weigh_copies)
    rows = found.rows.orderBy("vec_id").collect()
    assert [r.vec_id for r in rows] == list(range(len(vectors)))

    steps = np.floor(64 * vectors.astype(float)).astype(int) + 1_000_000
    fit = steps if weigh_copies else np.unique(steps, axis=0)
    total, n = fit.sum(axis=0), len(fit)
    assert found.fitted == n and [int(r.deviation) for r in rows] == ((n * steps - total) ** 2).sum(axis=1).tolist()
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[:0:-1], axes[:, :0:-1]
    expected = (steps - total / n) @ axes / np.sqrt(values)
    assert np.allclose(np.abs([r.whitened for r in rows]), np.abs(expected), atol=1e-8)
    assert np.allclose(found.explained, values / values.sum()) and found.identity_error < 1e-9


def test_large_deviations_stay_exact(make_vectors):
    found = whitening.whiten(make_vectors([[3e7, -3e7], [-3e7, 3e7], [0, 1]]))
    steps = [[int(64 * c) + 1_000_000 for c in v] for v in ([30_000_000, -30_000_000], [-30_000_000, 30_000_000], [0, 1])]
    total = [sum(c) for c in zip(*steps)]
    exact = [sum((3 * c - t) ** 2 for c, t in zip(v, total)) for v in steps]
    assert [int(r.deviation) for r in found.rows.orderBy("vec_id").collect()] == exact


def test_nothing_to_whiten(make_vectors):
    assert whitening.whiten(make_vectors([])).rows.count() == 0
    assert whitening.whiten(make_vectors([None, [NAN, 1]])).rows.count() == 0
    alone = whitening.whiten(make_vectors([[1, 2], [1, 2]]))
    assert alone.explained == [] and [r.whitened for r in alone.rows.collect()] == [[], []]


def linked_by_brute_force(vectors, cosine=0.9):
    near = cells.unit(np.array(vectors, np.float32)) @ cells.unit(np.array(vectors, np.float32)).T >= cosine
    group = np.arange(len(near))
    while (new := np.where(near, group, len(near)).min(axis=1)).tolist() != group.tolist():
        group = new
    return near, group


@pytest.mark.parametrize("count", [1, 12])
def test_near_duplicate_vectors_by_all_pairs(make_vectors, count):
    rng = np.random.default_rng(4)
    lone, heap, chain = random_vectors(500, 24), random_vectors(1, 24), random_vectors(1, 24, seed=8)
    near = heap + 0.05 * rng.normal(size=(1500, 24))
    wide = heap + 0.33 * rng.normal(size=(300, 24))
    path = [chain[0]]
    for _ in range(20):
        path.append(path[-1] + 0.3 * rng.normal(size=24))
    vectors = np.concatenate([lone, near, wide, path, np.repeat(lone[:1], 40, axis=0), 1e-20 * lone[:1]]).astype(np.float32)
    odd = [None, [0] * 24, [None] * 24, [NAN] * 24, [INF] * 24]
    rows = cells.near_duplicate_vectors(make_vectors([*vectors, *odd]), cells=count).orderBy("vec_id").collect()
    linked, group = linked_by_brute_force(vectors)
    found, exact = np.array([r.n_links for r in rows[: len(vectors)]]), linked.sum(axis=1) - 1
    assert (found <= exact).all() and found.sum() >= (1 if count == 1 else 0.98) * exact.sum()
    if count == 1:
        assert [r.component_id for r in rows[: len(vectors)]] == group.tolist()
    assert all(r.kept == (r.vec_id == r.component_id) for r in rows)
    assert [(r.n_links, r.component_id, r.kept) for r in rows[len(vectors) :]] == [(0, len(vectors) + i, True) for i in range(len(odd))]


def test_pairs_near_the_threshold_are_found_across_cells(make_vectors):
    rng = np.random.default_rng(6)
    left, side = cells.unit(rng.normal(size=(3000, 48))), rng.normal(size=(3000, 48))
    side = cells.unit(side - (side * left).sum(axis=1, keepdims=True) * left)
    pairs = np.concatenate([left, 0.93 * left + math.sqrt(1 - 0.93**2) * side])
    rows = cells.near_duplicate_vectors(make_vectors(pairs), cells=40).collect()
    assert sum(r.n_links for r in rows) >= 0.97 * len(pairs)


def test_no_vectors_have_no_groups(make_vectors):
    assert cells.near_duplicate_vectors(make_vectors([])).count() == 0
    assert [r.kept for r in cells.near_duplicate_vectors(make_vectors([None, None])).collect()] == [True, True]


TEXTS = [None, "", " \n\n -- \n", "One", "Straße É\nÉ one\r\n\ntwo", "a\nb\nc\nd", *(f"The ox {i % 7} ran far\n" * 9 + f"x{i}\nEnd." for i in range(60)), "z" * 70_000 + "\n" + "q " * 60_000]


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return [crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))]], len(words)


def test_resampling_against_features_of_whole_texts(spark, make_docs):
    target = ["the fox ran far", None, "one\ntwo"]
    found = {r.doc_id: r for r in resampling.resample(make_docs(TEXTS), spark.createDataFrame([(t,) for t in target], "text string")).collect()}
    s, t = (Counter(b for text in texts for b in features(text)[0]) for texts in (TEXTS, target))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in s}
    scores = {}
    for i, text in enumerate(TEXTS):
        buckets, words = features(text)
        weight = sum(gain[b] for b in buckets) // max(len(buckets), 1)
        draw = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        score = weight + math.floor(-1000 * math.log(-math.log(draw)))
        assert (found[i].n_features, found[i].weight, found[i].score) == (len(buckets), weight, score)
        if words >= 20:
            scores[i] = score
    order = sorted(scores, key=lambda i: (-scores[i], i))[: len(scores) // 4]
    assert {i: r["rank"] for i, r in found.items() if r["rank"]} == {i: place + 1 for place, i in enumerate(order)}


def test_resampling_odd_tables(spark, make_docs):
    nothing = spark.createDataFrame([], "text string")
    assert resampling.resample(make_docs([]), nothing).count() == 0
    docs = spark.createDataFrame([(None, "a b"), (None, "c"), (5, "a b")], "doc_id long, text string")
    rows = resampling.resample(docs, nothing).collect()
    assert sorted((r.doc_id or 0, r.n_features, r["rank"]) for r in rows) == [(0, 4, None), (5, 3, None)]


def test_a_vector_far_off_the_others_has_neighbours(make_vectors):
    rng = np.random.default_rng(9)
    heap = np.ones(16) + 0.05 * rng.normal(size=(1100, 16))
    vectors = np.concatenate([[-np.ones(16)], heap]).astype(np.float32)
    rows = neighbours.nearest_vectors(make_vectors(vectors), F.col("vec_id") == 0).collect()
    lengths = np.linalg.norm(vectors[1:].astype(float) - vectors[0], axis=1)
    assert len(rows) == 10 and max(r.score for r in rows) < np.median(lengths)
