"""Mining hard negatives: rows of another label that lie close to an anchor, but not too close.

Scores are inner products of whole-number vectors and have to be exact, while
the fast matrix product is that of 32-bit floats, exact up to 2^24. So vectors are
multiplied modulo a few small primes, where sums stay below that, and the scores are put
together again from their remainders.

Anchors and rows are dealt to blocks, and every pair of blocks is one piece of work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_lake.llm.tables import stored

SCALE = 256            # a component of 1.0 as a whole number
POSITIVES = 5
NEGATIVES = 3
LEAST, MOST = 50, 95   # a negative's score in percent of the positive's
BLOCK_ROWS = 8192
TILE_ROWS = 256        # anchors multiplied at once
EXACT = 1 << 24        # whole numbers that 32-bit floats hold
LARGEST = 2.0 ** 61    # squared length up to which scores fit a long with room
NONE = np.iinfo(np.int64).min


class Residues(NamedTuple):
    """A number system of remainders modulo ``primes``."""

    primes: tuple[int, ...]

    @classmethod
    def for_scores(cls, largest: float, dimensions: int) -> Residues:
        """The largest primes whose products of ``dimensions`` terms stay exact, enough of them for scores up to ``largest``."""
        primes, product = [], 1
        number = int(2 * np.sqrt((EXACT - 1) / max(dimensions, 1)))
        while product <= 4 * (largest + number):
            number = next(n for n in range(number - 1, 2, -1) if n % 2 and all(n % d for d in range(3, int(n ** 0.5) + 1, 2)))
            primes.append(number)
            product *= number
        return cls(tuple(primes))

    def split(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Remainders nearest to zero, one matrix per prime."""
        return [(vectors - p * np.rint(vectors / p)).astype(np.float32) for p in self.primes]

    def multiply(self, a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
        """Exact signed inner products of all rows of ``a`` with all of ``b``.

        By Chinese remaindering: each prime adds one digit, which is what its own
        remainder leaves over after the digits before it.
        """
        digits: list[np.ndarray] = []
        total, weight = None, 1
        for i, p in enumerate(self.primes):
            digit = _nearest(a[i] @ b[i].T, p)
            for earlier, q in zip(digits, self.primes):
                digit = _nearest(_nearest(digit - earlier, p) * np.float32(_signed(pow(q, -1, p), p)), p)
            digits.append(digit)
            part = digit.astype(np.int64) * weight
            total = part if total is None else total + part
            weight *= p
        return total


def _signed(x: int, p: int) -> int:
    return x - p if x > p // 2 else x


def _nearest(x: np.ndarray, p: int) -> np.ndarray:
    """``x`` modulo ``p``, within one of the remainder nearest to zero."""
    return x - np.float32(p) * np.rint(x * np.float32(1 / p))


class Block(NamedTuple):
    """Rows in the order of their ids."""

    ids: np.ndarray
    labels: list
    vectors: np.ndarray
    table: pa.Table


def read_block(table: pa.Table, dimensions: int) -> Block:
    table = table.sort_by("id")
    rows = table["vector"].combine_chunks()
    sizes = pa.compute.list_value_length(rows).to_numpy()
    vectors = np.zeros((len(sizes), dimensions))
    vectors[np.arange(dimensions) < sizes[:, None]] = rows.flatten().to_numpy()
    return Block(table["id"].to_numpy(), table["label"].to_pylist(), np.floor(SCALE * vectors), table)


def best(scores: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and column of the ``n`` highest scores of each row, the first of equal ones first; ``NONE`` isn't a score."""
    rows = np.arange(len(scores))
    for _ in range(min(n, scores.shape[1])):
        column = scores.argmax(axis=1)
        here = scores[rows, column] != NONE
        yield rows[here], column[here]
        scores[rows, column] = NONE


def in_blocks(anchors: DataFrame, rows: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``compare`` every block of anchors with every block of rows."""
    a, r = (-(-table.count() // BLOCK_ROWS) for table in (anchors, rows))
    if not a:
        return anchors.sparkSession.createDataFrame([], schema)
    number = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    # Anchors are some of the rows; named anew, Spark can tell the two sides' columns apart.
    left = anchors.select(*[F.col(c).alias(c) for c in anchors.columns]).withColumn("_a", number(a)).withColumn("_r", every(r))
    right = rows.withColumn("_r", number(r)).withColumn("_a", every(a))
    return left.groupBy("_a", "_r").cogroup(right.groupBy("_a", "_r")).applyInArrow(compare, schema)


def nearest_of_label(anchors: DataFrame, rows: DataFrame, system: Residues, dimensions: int, n: int) -> DataFrame:
    """``id``, ``other`` and ``score`` of the ``n`` best other rows with an anchor's label."""
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        a, b = read_block(left, dimensions), read_block(right, dimensions)
        x, y = system.split(a.vectors), system.split(b.vectors)
        members: dict[object, list[int]] = {}
        for i, label in enumerate(b.labels):
            members.setdefault(label, []).append(i)
        wanting: dict[object, list[int]] = {}
        for i, label in enumerate(a.labels):
            if label in members:
                wanting.setdefault(label, []).append(i)
        found = [(np.zeros(0, np.int64),) * 3]
        for label, queries in wanting.items():
            same = np.array(members[label])
            for at in range(0, len(queries), TILE_ROWS):
                tile = np.array(queries[at:at + TILE_ROWS])
                scores = system.multiply([m[tile] for m in x], [m[same] for m in y])
                scores[a.ids[tile][:, None] == b.ids[same]] = NONE
                found += [(a.ids[tile[i]], b.ids[same[j]], scores[i, j]) for i, j in best(scores, n)]
        return pa.table(dict(zip(("id", "other", "score"), map(np.concatenate, zip(*found)))))

    order = Window.partitionBy("id").orderBy(F.desc("score"), "other")
    return in_blocks(anchors, rows, compare, "id long, other long, score long") \
        .withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= n).drop("_rank")


def percent(score: np.ndarray, share: int) -> np.ndarray:
    """``share`` percent of each score, rounded down, without leaving 64 bits."""
    return score // 100 * share + score % 100 * share // 100


def nearest_of_others(anchors: DataFrame, rows: DataFrame, system: Residues, dimensions: int, n: int,
                      least: int, most: int) -> DataFrame:
    """``id``, ``positive_score``, ``other``, ``score`` and ``rank`` of the ``n`` best rows of other labels.

    Only scores from ``least`` to ``most`` percent of a positive's count; ``anchors``
    have those of their positives in ``positives``.
    """
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        a, b = read_block(left, dimensions), read_block(right, dimensions)
        x, y = system.split(a.vectors), system.split(b.vectors)
        codes: dict[object, int] = {}
        labels = [np.array([codes.setdefault(label, len(codes)) for label in block.labels], np.int64) for block in (a, b)]
        positives = a.table["positives"].to_pylist()
        found = [(np.zeros(0, np.int64),) * 4]
        for at in range(0, len(a.ids) if len(b.ids) else 0, TILE_ROWS):
            tile = slice(at, at + TILE_ROWS)
            scores = system.multiply([m[tile] for m in x], y)
            scores[labels[0][tile][:, None] == labels[1]] = NONE
            for place in range(max(map(len, positives[tile]))):
                some = np.array([i for i, known in enumerate(positives[tile]) if len(known) > place])
                positive = np.array([positives[at + i][place] for i in some])
                high, low = percent(positive, most), -percent(-positive, least)
                kept = scores[some]
                kept[(kept > high[:, None]) | (kept < low[:, None])] = NONE
                found += [(a.ids[at + some[i]], positive[i], b.ids[j], scores[some[i], j]) for i, j in best(kept, n)]
        return pa.table(dict(zip(("id", "positive_score", "other", "score"), map(np.concatenate, zip(*found)))))

    order = Window.partitionBy("id", "positive_score").orderBy(F.desc("score"), "other")
    return in_blocks(anchors, rows, compare, "id long, positive_score long, other long, score long") \
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)


def mine(embeddings: DataFrame, is_anchor: Callable[[str], Column], positives: int = POSITIVES, negatives: int = NEGATIVES,
         least: int = LEAST, most: int = MOST) -> DataFrame:
    """For every anchor and each of its positives, the best rows of other labels within a window of scores.

    Gives ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Components count as whole numbers, ``SCALE`` times their value rounded
    down. Positives are the best rows of the anchor's label. Of equal scores
    the smaller id comes first.

    Needs ``vec_id``, ``embedding`` and ``label``; other columns are left out. Rows with a NULL
    in one of these or in the vector, or with a number that isn't finite, take no
    part, nor do those too long for their scores to fit a long. Shorter vectors count as
    filled up with zeros. Repeated rows count once, and a row is never its own partner.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = lambda x: F.coalesce(x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))
    squares = F.aggregate("vector", F.lit(0.0), lambda sum, x: sum + (F.abs(x) * SCALE + 1) * (F.abs(x) * SCALE + 1))
    rows = embeddings.select(F.col("vec_id").cast("long").alias("id"), "label", vector.alias("vector")).dropna() \
                     .filter(F.forall("vector", finite)).filter(squares < LARGEST).distinct()
    rows = stored(rows, "vectors")
    largest, dimensions = rows.agg(F.max(squares), F.max(F.size("vector"))).first()
    system = Residues.for_scores(largest or 0.0, dimensions or 1)
    anchors = rows.filter(is_anchor("id"))
    near = stored(nearest_of_label(anchors, rows, system, dimensions or 1, positives), "positives")
    wanted = near.groupBy("id").agg(F.collect_set("score").alias("positives"))
    hard = nearest_of_others(anchors.join(wanted, "id"), rows, system, dimensions or 1, negatives, least, most)
    return near.select(F.col("id").alias("anchor_id"), F.col("other").alias("positive_id"), F.col("score").alias("positive_score")) \
               .join(hard.withColumnRenamed("id", "anchor_id"), ["anchor_id", "positive_score"]) \
               .select("anchor_id", "positive_id", "rank", F.col("other").alias("negative_id"), "positive_score",
                       F.col("score").alias("negative_score"))
