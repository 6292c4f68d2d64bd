import numpy as np
import pytest
from pyspark.sql import functions as F

from retail_lake.llm import hard_negatives
from retail_lake.llm.hard_negatives import Residues

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def plain(rows, positives=5, negatives=3):
    """The same by comparing every row with every other, in Python's whole numbers."""
    rows = {i: (label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, v, label, _ in rows}
    found = set()
    for anchor in (i for i in rows if i % 50 == 0):
        label, vector = rows[anchor]
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in rows.items() if i != anchor)
        for positive, i, _ in [s for s in scores if s[2] == label][:positives]:
            fit = [s for s in scores if s[2] != label and -50 * positive <= -100 * s[0] <= -95 * positive][:negatives]
            found |= {(anchor, i, rank, n, -positive, -score) for rank, (score, n, _) in enumerate(fit, 1)}
    return found


def mined(spark, rows):
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), lambda i: F.col(i) % 50 == 0).collect()
    assert len(found) == len(set(found))
    return set(map(tuple, found))


@pytest.mark.parametrize("largest, dimensions", [(100, 1), (7e4, 64), (2.0 ** 60, 64), (1e12, 1500)])
def test_products_are_exact(largest, dimensions):
    rng, size = np.random.default_rng(1), int((largest / dimensions) ** 0.5)
    a, b = (rng.integers(-size, size + 1, (40, dimensions)) for _ in range(2))
    a[0], b[0], b[1] = size, size, -size  # the extremes
    system = Residues.for_scores(largest, dimensions)
    assert (system.multiply(system.split(a.astype(float)), system.split(b.astype(float))) == a @ b.T).all()


def test_all_pairs_agree_with_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "TILE_ROWS", 7)
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(700, 12)) + 1) / 5
    vectors[100:160] = vectors[100]  # ties
    rows = [(i * 5, v.astype(np.float32).tolist(), int(rng.integers(4) ** 2 % 4), "own") for i, v in enumerate(vectors)]
    found = mined(spark, rows)
    assert len(found) > 500
    assert found == plain(rows)


def test_odd_rows_and_empty_tables(spark):
    a, b = [1.0, 0.0], [0.75, 0.5]
    rows = [(0, a, 1, "x"), (0, a, 1, "x"), (1, a, 1, "x"), (2, b, 2, "x"), (3, [0.75], 3, "x"), (4, None, 2, "x"), (5, b, None, "x"),
            (6, [None, 1.0], 2, "x"), (7, [float("nan"), 1.0], 2, "x"), (8, [3e38, 1.0], 2, "x"), (None, a, 1, "x"), (50, [], 9, "x")]
    assert mined(spark, rows) == {(0, 1, 1, 2, 65536, 49152), (0, 1, 2, 3, 65536, 49152)}
    assert mined(spark, []) == set()
