"""Hard negatives and clusters against plain recomputations. All vectors are made up for the tests."""

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from cartwheel.llm import centroid_clusters, hard_negatives

VECTORS_DDL = "vec_id long, embedding array<float>, label int, cluster string, rank int"


def _rows(count, width=12, seed=5):
    draw = np.random.default_rng(seed)
    centers = draw.standard_normal((6, width))
    rows = []
    for i in range(count):
        vector = (centers[i % 6] + 0.7 * draw.standard_normal(width)).astype(np.float32)
        rows.append((i, vector.tolist(), int(draw.integers(4)), "x", 0))
    # Ties, repeats and rows that can't take part.
    rows[40] = (40, rows[41][1], rows[41][2], "x", 0)
    rows[50] = (50, [0.0] * width, 1, None, None)
    odd = [None, [], [None] * width, [math.nan] * width, [math.inf] * width, [3e38] * width, [1.0] * (width - 1)]
    return rows + [(count + i, vector, 1, "x", 0) for i, vector in enumerate(odd)] + [(count + 20, [1.0] * width, None, "x", 0)]


def test_product_is_exact_for_odd_shapes_and_sums_that_wrap():
    draw = np.random.default_rng(1)
    for shape in [(1, 1, 1), (33, 64, 70), (65, 33, 129), (100, 0, 40), (0, 64, 5)]:
        a, b = draw.integers(-(2**28), 2**28, shape[:2]), draw.integers(-(2**28), 2**28, shape[1:])
        assert (hard_negatives.product(a, b) == (a.astype(object) @ b.astype(object) if shape[1] else 0)).all()
    top = np.full((64, 64), 2**31 - 1)
    top[:, 1::2] *= -1
    assert (hard_negatives.product(top, np.full((64, 64), 2**31 - 1)) == 0).all()


def _brute_negatives(rows, step, scale, positives, negatives, window):
    usable = [(i, [math.floor(scale * x) for x in v], label) for i, v, label, *_ in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) and abs(x) < 1e30 for x in v)]
    found = []
    for anchor, own, label in usable:
        if anchor % step:
            continue
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, other) for i, v, other in usable if i != anchor and len(v) == len(own))
        for score, positive, _ in [r for r in scored if r[2] == label][:positives]:
            inside = [r for r in scored if r[2] != label and window[0] * -score <= 100 * -r[0] <= window[1] * -score]
            found += [(anchor, positive, rank, r[1], -score, -r[0]) for rank, r in enumerate(inside[:negatives], 1)]
    return sorted(found)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    rows = _rows(400)
    table = spark.createDataFrame(rows, VECTORS_DDL)
    want = _brute_negatives(rows, 5, 64, 5, 10, (30, 90))
    assert len(want) > 1000
    for block in (37, 2_048):
        monkeypatch.setattr(hard_negatives, "BLOCK", block)
        got = hard_negatives.mined_negatives(table, F.col("vec_id") % 5 == 0, scale=64)
        assert sorted(map(tuple, got.collect())) == want
    assert hard_negatives.mined_negatives(table.limit(0), F.col("vec_id") % 5 == 0, scale=64).collect() == []


def test_repeated_candidates_take_a_rank_each(spark):
    rows = [(0, [1.0], 0), (1, [1.0], 0), (2, [0.5], 1), (2, [0.5], 1)]
    got = hard_negatives.mined_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"), F.col("vec_id") == 0, scale=10)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 1, 2, 100, 50), (0, 1, 2, 2, 100, 50)]


def _brute_clusters(rows, k, rounds, scale, width):
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v, *_ in rows if v is not None and len(v) == width and all(x is not None and math.isfinite(x) and abs(x) < 1e30 for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(str(r[0]).encode()).hexdigest())[:k]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), at) for at, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(part) // len(own) for part in zip(*own)] if own else old for own, old in zip(members, centroids)]
    found = {i: nearest(v) for i, v in kept}
    sums = [sum(d for d, at in found.values() if at == c) for c in range(len(centroids))]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, at, d, sums[at], sum(sums), digests[at]) for i, (d, at) in found.items())


def test_clusters_equal_plain_k_means(spark):
    rows = _rows(500)
    table = spark.createDataFrame(rows, VECTORS_DDL)
    order = F.sha2(F.col("vec_id").cast("string"), 256)
    for k, rounds in ((7, 1), (7, 6), (3, 50)):
        got = centroid_clusters.clustered(table, order, k=k, rounds=rounds, scale=32, width=12)
        assert sorted(map(tuple, got.collect())) == _brute_clusters(rows, k, rounds, 32, 12)
    few = centroid_clusters.clustered(table.limit(2), order, k=7, rounds=3, scale=32, width=12)
    assert sorted((r.cluster, r.distance) for r in few.collect()) == [(0, 0), (1, 0)]
    assert centroid_clusters.clustered(table.limit(0), order, k=7, rounds=3, scale=32, width=12).collect() == []


def test_bounds_spare_vectors_near_their_centroid(monkeypatch):
    centroids = np.array([[0, 0], [1000, 0]])
    cluster, seen = np.array([0, 0]), np.array([0, 0])
    squares = centroid_clusters._squares(np.array([[10, 0], [480, 0]]), centroids)
    # The own centroid went far away and came back to (30, 0): only where it is now counts.
    moves = np.array([[30.0, 0.0]])
    assert centroid_clusters._doubtful(squares, cluster, seen, moves).tolist() == [False, False]
    assert centroid_clusters._doubtful(squares, cluster, seen, moves * 2).tolist() == [False, True]
