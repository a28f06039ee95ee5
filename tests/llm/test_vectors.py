"""Clusters and codes of vectors against plain searches over all centroids."""

import hashlib
import math

import numpy as np
import pytest

from sentvault.llm import centroid_clusters, vector_codes, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, code string"


def _rows(n, dimensions, seed=0):
    """Random vectors with exact ties and repeats, and odd rows that must be left out."""
    rng = np.random.default_rng(seed)
    values = rng.normal(0, 0.3, (n, dimensions)) + rng.integers(-2, 3, (n, 1)) * 0.2
    values[n // 2 : n // 2 + n // 8] = values[0]
    rows = [(i, v.astype(np.float32).tolist(), None if i % 5 == 0 else i % 3, "x", "y") for i, v in enumerate(values)]
    odd = [None, [], [1.0] * (dimensions - 1), [float("nan")] * dimensions, [float("inf")] + [0.0] * (dimensions - 1), [None] * dimensions]
    return rows, rows + [(n + i, v, 1, None, None) for i, v in enumerate(odd)]


def _plain(vectors, entries):
    distance = ((vectors[:, None] - entries[None]) ** 2).sum(2)
    return distance.argmin(1), distance.min(1)


def _moved(vectors, entries):
    label, _ = _plain(vectors, entries)
    return np.stack([np.floor_divide(vectors[label == i].sum(0), (label == i).sum()) if (label == i).any() else e for i, e in enumerate(entries)])


def _whole(rows):
    return np.array([[math.floor(1024 * x) for x in r[1]] for r in rows])


@pytest.mark.parametrize("search", [centroid_clusters.nearest, vector_codes.nearest])
@pytest.mark.parametrize("largest", [3, 600, whole_vectors.LARGEST])
def test_searches_find_the_first_nearest_entry(search, largest):
    rng = np.random.default_rng(largest)
    for k, dimensions in ((1, 5), (7, 1), (40, 16), (256, 8)):
        vectors, entries = (rng.integers(-largest, largest + 1, (n, dimensions)) for n in (500, k))
        got, want = search(vectors, entries), _plain(vectors, entries)
        assert (got[0] == want[0]).all() and (got[1] == want[1]).all()


def test_clusters_equal_a_plain_search(spark):
    kept, rows = _rows(300, 64)
    found, centroids = centroid_clusters.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))
    vectors = _whole(kept)
    first = sorted(range(len(kept)), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:8]
    want = vectors[first]
    for _ in range(10):
        want = _moved(vectors, want)
    assert (centroids == want).all()
    label, distance = _plain(vectors, want)
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == dict(enumerate(zip(label.tolist(), distance.tolist())))


def test_codes_equal_a_plain_search(spark):
    kept, rows = _rows(700, 64, seed=1)
    found, books = vector_codes.encode_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5))
    codes, errors = [], 0
    for i, part in enumerate(np.split(_whole(kept), 4, axis=1)):
        want = part[:256]
        for _ in range(4):
            want = _moved(part, want)
        assert (books[i] == want).all()
        label, distance = _plain(part, want)
        codes.append(label)
        errors = errors + distance
    want = {i: (bytes(code), error, None if i % 5 == 0 else i % 3) for i, (code, error) in enumerate(zip(np.stack(codes, 1).tolist(), errors.tolist()))}
    assert {r.vec_id: (bytes(r.code), r.error, r.label) for r in found.collect()} == want


def test_few_and_no_vectors(spark):
    kept, _ = _rows(3, 64)
    for rows in (kept, []):
        frame = spark.createDataFrame([*rows, (None, None, None, None, None)], SCHEMA)
        for run in (centroid_clusters.cluster_vectors, vector_codes.encode_vectors):
            found, entries = run(frame)
            assert found.count() == len(rows) and entries.shape[-2] == len(rows)
