"""Quality rules: fixed limits, then boosted trees over text statistics.

The trees are fitted on a bounded sample of labelled documents, with the scores
held monotonic in chosen statistics: more symbols or more repetition never makes
a text better. For scoring they are flat arrays of nodes, so a whole batch of
documents walks all trees at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.llm.statistics import COUNTS, FEATURES, features, labelled_counts, text_counts
from retail_lake.llm.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
FIT_ROWS = 20_000
# Sign of the effect that a statistic may have on the score; others are free.
DIRECTIONS = {"symbols": -1, "repeated lines": -1, "repeated words": -1, "capitals": -1}


class Trees(NamedTuple):
    """Complete binary trees: the children of node i are 2i+1 and 2i+2; values belong to the leaves."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of a good text for every row of ``x``."""
        total, trees = np.full(len(x), self.start), np.arange(len(self.value))
        inner, depth = self.feature.shape[1], int(np.log2(self.value.shape[1]))
        for rows in np.array_split(np.arange(len(x)), len(x) // 4096 + 1):
            node = np.zeros((len(rows), len(trees)), np.int64)
            for _ in range(depth):
                right = x[rows[:, None], self.feature[trees, node]] > self.threshold[trees, node]
                node = 2 * node + 1 + right
            total[rows] += self.value[trees, node - inner].sum(axis=1)
        return total


def best_split(codes: np.ndarray, gradient: np.ndarray, weight: np.ndarray, bins: int, directions: np.ndarray,
               low: float, high: float, l2: float) -> tuple[float, int, int, float, float]:
    """Gain, feature, bin and the values left and right of the best allowed split."""
    n_features = codes.shape[1]
    cell = (codes + np.arange(n_features) * bins).ravel()
    sums = [np.bincount(cell, np.repeat(v, n_features), n_features * bins).reshape(n_features, bins).cumsum(axis=1)
            for v in (gradient, weight)]
    left, right = [s[:, :-1] for s in sums], [s[:, -1:] - s[:, :-1] for s in sums]
    values = [np.clip(g / (h + l2), low, high) for g, h in (left, right)]
    gain = sum(v * g - v * v * (h + l2) / 2 for v, (g, h) in zip(values, (left, right)))
    barred = (directions[:, None] * (values[1] - values[0]) < 0) | (left[1] < 1) | (right[1] < 1)
    feature, at = np.unravel_index(np.where(barred, -np.inf, gain).argmax(), gain.shape)
    return (-np.inf if barred[feature, at] else gain[feature, at], int(feature), int(at),
            values[0][feature, at], values[1][feature, at])


def fit_trees(x: np.ndarray, y: np.ndarray, directions: np.ndarray, trees: int = 60, depth: int = 3,
              rate: float = 0.2, bins: int = 32, l2: float = 1.0) -> Trees:
    """Boosted trees for the log-odds of ``y``, monotonic in the features whose direction isn't 0.

    A split on such a feature bounds the values of everything below it by the
    middle between both sides, so the whole tree keeps the direction.
    """
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    codes = np.column_stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(x.shape[1])])
    share = np.clip(y.mean(), 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    inner = 2 ** depth - 1
    feature, threshold = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    value, score = np.zeros((trees, inner + 1)), np.full(len(x), start)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-score))
        gradient, weight = y - chance, chance * (1 - chance)
        node, bounds = np.zeros(len(x), np.int64), {0: (-np.inf, np.inf)}
        for i in range(inner):
            rows, (low, high) = np.flatnonzero(node == i), bounds[i]
            bounds[2 * i + 1] = bounds[2 * i + 2] = (low, high)
            g, h = gradient[rows].sum(), weight[rows].sum() + l2
            whole = np.clip(g / h, low, high)
            gain, f, at, left, right = best_split(codes[rows], gradient[rows], weight[rows], bins, directions, low, high, l2)
            if gain > whole * g - whole * whole * h / 2 + 1e-9:
                feature[t, i], threshold[t, i] = f, edges[at, f]
                middle = (left + right) / 2
                if directions[f]:
                    below, above = (low, middle), (middle, high)
                    bounds[2 * i + 1], bounds[2 * i + 2] = (below, above) if directions[f] > 0 else (above, below)
            node[rows] = 2 * i + 1 + (x[rows, feature[t, i]] > threshold[t, i])
        for leaf in range(inner + 1):
            rows = node == inner + leaf
            value[t, leaf] = rate * np.clip(gradient[rows].sum() / (weight[rows].sum() + l2), *bounds[inner + leaf])
        score += value[t, node - inner]
    return Trees(feature, threshold, value, start)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = FIT_ROWS) -> Trees | None:
    """Trees for ``labels.quality`` from at most ``max_rows`` labelled documents; None without any."""
    sample = labelled_counts(docs, labels, "quality", max_rows).toArrow()
    if not sample.num_rows:
        return None
    x, y = features(sample["counts"].combine_chunks()), sample["label"].to_numpy()
    order = np.lexsort((*x.T, y))  # sums then add up alike in every run
    return fit_trees(x[order], y[order], np.array([DIRECTIONS.get(name, 0) for name in FEATURES]))


def apply_rules(docs: DataFrame, trees: Trees | None) -> DataFrame:
    """``docs`` with the text's counts, ``base_failed`` and ``kept``.

    Needs ``text``; columns named like the added ones are replaced. A NULL text
    counts as empty and fails. Without trees the fixed limits alone decide.
    Repeated rows are judged alike; an empty table gives an empty result.
    """
    counted = docs.withColumn("_counts", text_counts(F.col("text")))
    verdict = F.lit(True)
    if trees is not None:
        judge = F.arrow_udf(lambda counts: pa.array(trees.score(features(counts)) >= 0), "boolean")
        verdict = judge("_counts")
    counted = counted.withColumn("_good", verdict) \
                     .withColumns({name: F.col(f"_counts.{name}") for name in COUNTS[:5]})
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return counted.withColumn("base_failed", failed) \
                  .withColumn("kept", ~F.col("base_failed") & F.col("_good")).drop("_counts", "_good")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rules' verdict on every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return apply_rules(docs, train(docs, read_table(spark, data_dir, "labels"))).drop("text")
