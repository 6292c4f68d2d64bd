"""Quality scores from a kernel classifier over text statistics.

Random Fourier features stand in for a Gaussian kernel: cosines of random
projections whose products approximate it. Each partition sums its part of the
normal equations of a ridge regression, the sums are solved once, and an
isotonic curve turns the raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.llm.statistics import FEATURES, features, labelled_counts, text_counts
from retail_lake.llm.tables import read_table, stored

FIT_ROWS = 50_000
FIT_PARTITIONS = 8
KERNEL_FEATURES = 256
RIDGE = 1e-3
CALIBRATION_SHARE = 5  # one in so many labelled documents fits the curve, the others the regression


class KernelMap(NamedTuple):
    """Standardised statistics to random Fourier features."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        inner = np.clip((x - self.mean) / self.scale, -8, 8) @ self.directions + self.phases
        return np.column_stack([np.cos(inner) * np.sqrt(2 / len(self.phases)), np.ones(len(x))])


class Classifier(NamedTuple):
    kernel: KernelMap
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.kernel(x) @ self.weights, self.raw, self.calibrated), 0, 1)


def kernel_map(mean: np.ndarray, deviation: np.ndarray, n: int = KERNEL_FEATURES, seed: int = 0) -> KernelMap:
    """``n`` random features for a kernel as wide as typical documents lie apart."""
    rng = np.random.default_rng(seed)
    width = np.sqrt(len(mean))
    return KernelMap(mean, np.where(deviation > 1e-12, deviation, 1.0),
                     rng.normal(size=(len(mean), n)) / width, rng.uniform(0, 2 * np.pi, n))


def summed(sample: DataFrame, part: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of ``part(x, y)``, a flat array; every partition sends one."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [part(features(batch["counts"]), batch["label"].to_numpy()) for batch in batches if batch.num_rows]
        if parts:
            yield pa.record_batch({"sums": [sum(parts).astype("<f8").tobytes()]}, pa.schema({"sums": pa.binary()}))

    rows = sample.mapInArrow(sums, "sums binary").collect()
    return sum(np.frombuffer(row.sums, "<f8") for row in rows)


def isotonic(raw: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the non-decreasing curve closest to the labels: mean score and mean label of each level."""
    blocks: list[list[float]] = []  # count, sum of labels, sum of scores
    for i in np.lexsort((label, raw)):
        blocks.append([1.0, label[i], raw[i]])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    count, labels, scores = np.array(blocks).T
    return scores / count, labels / count


def train(docs: DataFrame, labels: DataFrame, max_rows: int = FIT_ROWS) -> Classifier | None:
    """Fit on at most ``max_rows`` labelled documents; None if there are none.

    That bound also holds what comes to the driver: a small matrix from each
    partition of the sample, and the documents that fit the curve.
    """
    fold = F.pmod(F.xxhash64("counts"), F.lit(CALIBRATION_SHARE))
    sample = stored(labelled_counts(docs, labels, "quality", max_rows).withColumn("fold", fold), "labelled")
    sample = sample.repartition(FIT_PARTITIONS, "counts").sortWithinPartitions("counts", "label")
    n = len(FEATURES)
    moments = summed(sample, lambda x, y: np.concatenate([[len(x)], x.sum(axis=0), (x * x).sum(axis=0)]))
    if not np.any(moments):
        return None
    mean = moments[1:n + 1] / moments[0]
    kernel = kernel_map(mean, np.sqrt(np.maximum(moments[n + 1:] / moments[0] - mean ** 2, 0)))

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = kernel(x)
        return np.column_stack([z.T @ z, z.T @ y]).ravel()

    size = KERNEL_FEATURES + 1
    system = summed(sample.filter("fold > 0"), equations)
    if not np.any(system):  # too few rows for two folds
        system = summed(sample, equations)
    system = system.reshape(size, size + 1)
    weights = np.linalg.solve(system[:, :-1] + RIDGE * moments[0] * np.eye(size), system[:, -1])
    held = sample.filter("fold = 0").toArrow()
    held = held if held.num_rows else sample.toArrow()
    raw = kernel(features(held["counts"].combine_chunks())) @ weights
    return Classifier(kernel, weights, *isotonic(raw, held["label"].to_numpy()))


def score_quality(docs: DataFrame, classifier: Classifier | None) -> DataFrame:
    """``docs`` with ``score``, the chance from 0 to 1 that the text is good.

    Needs ``text``; a column named ``score`` is replaced. A NULL text counts as
    empty. Repeated rows score alike. Without a classifier every score is 0.5.
    """
    if classifier is None:
        return docs.withColumn("score", F.lit(0.5))
    score = F.arrow_udf(lambda counts: pa.array(classifier.score(features(counts))), "double")
    return docs.withColumn("score", score(text_counts(F.col("text"))))


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by id, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that aren't held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id")))
    scored = score_quality(docs, train(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
