import numpy as np
from pyspark.sql import functions as F

from retail_lake.llm import neighbours

SCHEMA = "vec_id long, embedding array<float>, vector string"


def search(spark, rows, n=10):
    found = neighbours.nearest(spark.createDataFrame(rows, SCHEMA), lambda i: F.col(i) % 20 == 0, n)
    near = {}
    for r in found.orderBy("query_id", "rank").collect():
        near.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert len(near[r["query_id"]]) == r["rank"]
    return near


def nearest(vectors, query, n):
    scores = {i: float(np.dot(np.float64(v), np.float64(vectors[query]))) for i, v in vectors.items() if i != query}
    return sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:n]


def test_search_finds_most_neighbours_and_exact_scores(spark, monkeypatch):
    # Small leaves and few rounds' worth of room, so that the graph has to do the work.
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 600)
    rng = np.random.default_rng(1)
    vectors = {i: v.astype(np.float32) for i, v in enumerate(rng.normal(size=(2000, 16)))}
    near = search(spark, [(i, v.tolist(), "own") for i, v in vectors.items()])
    assert len(near) == 100
    hits = 0
    for query, found in near.items():
        want = dict(nearest(vectors, query, 10))
        hits += len(want.keys() & dict(found).keys())
        assert all(abs(score - want[i]) < 1e-9 for i, score in found if i in want)
    assert hits >= 0.9 * 1000


def test_equal_vectors_and_odd_rows(spark):
    a, b = [1.0, 0.0], [0.6, 0.8]
    rows = [(i, a, "x") for i in range(30)] + [(40, b, "x"), (40, b, "x"), (41, b, "x"), (60, None, "x"), (80, [0.0, 0.0], "x"),
                                               (100, [float("nan"), 1.0], "x"), (120, [None, 1.0], "x"), (None, a, "x"), (140, [1.0, 2.0, 3.0], "x")]
    near = search(spark, rows, 5)
    assert set(near) == {0, 20, 40}
    assert [i for i, _ in near[0]] == [1, 2, 3, 4, 5]
    assert [i for i, _ in near[20]] == [0, 1, 2, 3, 4]
    assert [i for i, _ in near[40]] == [41, 0, 1, 2, 3]
    assert search(spark, []) == {}
