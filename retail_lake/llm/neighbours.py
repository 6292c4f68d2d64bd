"""Approximate nearest neighbours by a neighbour graph.

NN-descent starts from a rough graph and improves it: neighbours of a vector are
likely neighbours of each other, so in every round each vector introduces the
ones it is linked with. Searches then walk the graph greedily, always on from the
nearest vectors found so far. Nearness is the inner product. Both go on until a
round finds hardly anything new, so larger tables get as many rounds as they need.

Vectors travel once to each block of work that compares them, not once per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_lake.llm.tables import read_table, stored

DEGREE = 40          # neighbours kept per vector
TREES = 8            # random partitions that start the graph
LEAF_ROWS = 4096     # vectors compared with each other in one leaf
LEAF_DEGREE = 16     # neighbours that a leaf gives each vector
SAMPLE = 15          # neighbours, and vectors it is a neighbour of, that a vector introduces
BEAM = 80            # nearest vectors found so far whose neighbours are looked at
SETTLED = 0.02       # share of links, or of vectors found, that a last round may still change
BLOCK_ROWS = 1024
EDGE = "id long, other long, score double"


def best(edges: DataFrame, n: int) -> DataFrame:
    """The ``n`` nearest ``other`` of each ``id``, each named once; ties go to the smaller one."""
    order = Window.partitionBy("id").orderBy(F.desc("score"), "other")
    return edges.withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= n).drop("_rank")


def merged(edges: DataFrame) -> DataFrame:
    """Links found more than once as one, with the first ``round`` that found them.

    Their scores may differ in the last digits, as blocks multiply in different orders.
    """
    return edges.groupBy("id", "other").agg(F.max("score").alias("score"), F.min("round").alias("round"))


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def _edges(id: np.ndarray, other: np.ndarray, score: np.ndarray) -> pa.Table:
    return pa.table({"id": id, "other": other, "score": score.astype(np.float64)})


def leaf_edges(ids: np.ndarray, vectors: np.ndarray, degree: int) -> Iterator[pa.Table]:
    """The nearest vectors of each vector within one leaf."""
    degree = min(degree, len(ids) - 1)
    for at in range(0, len(ids) if degree else 0, 512):
        scores = vectors[at:at + 512] @ vectors.T
        rows = np.arange(len(scores))
        scores[rows, at + rows] = -np.inf
        near = np.argpartition(-scores, degree - 1, axis=1)[:, :degree]
        yield _edges(ids[at + rows].repeat(degree), ids[near.ravel()], np.take_along_axis(scores, near, 1).ravel())


def first_graph(vectors: DataFrame, dimensions: int, trees: int = TREES) -> DataFrame:
    """Neighbours within leaves of random trees.

    The signs of random projections are a path down a tree. Sorted by their
    paths, vectors are cut into leaves of equal size, however they are spread.
    """
    planes = np.random.default_rng(0).normal(size=(dimensions, trees * 20))

    def paths(batch: pa.Array) -> pa.Array:
        bits = (matrix(batch) @ planes > 0).reshape(-1, 20) @ (1 << np.arange(20)[::-1])
        return pa.ListArray.from_arrays(np.arange(0, len(bits) + 1, trees, np.int32), bits)

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                if waiting and (rows + part.num_rows > LEAF_ROWS or waiting[-1]["tree"][-1] != part["tree"][0]):
                    yield from leaf(waiting)
                    waiting, rows = [], 0
                waiting.append(part)
                rows += part.num_rows
        if waiting:
            yield from leaf(waiting)

    def leaf(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(parts)
        for edges in leaf_edges(table["id"].to_numpy(), matrix(table["vector"]), LEAF_DEGREE):
            yield from edges.to_batches()

    sorted_rows = vectors.select("id", "vector", F.posexplode(F.arrow_udf(paths, "array<long>")("vector")).alias("tree", "path"))
    parts = max(trees, -(-vectors.count() * trees // LEAF_ROWS))
    return sorted_rows.repartitionByRange(parts, "tree", "path").sortWithinPartitions("tree", "path").mapInArrow(leaves, EDGE)


def in_blocks(pairs: DataFrame, vectors: DataFrame, compare, schema: str = EDGE) -> DataFrame:
    """``compare`` the pairs ``id``, ``other`` of each ``block``, given the vectors they name."""
    named = pairs.select(F.col("block").alias("to"), F.explode(F.array("id", "other")).alias("id")).distinct()
    return pairs.groupBy("block").cogroup(named.join(vectors, "id").groupBy("to")).applyInArrow(compare, schema)


def introduce(pairs: pa.Table, vectors: pa.Table) -> pa.Table:
    """Compare all vectors linked with the same one; keep those nearer than their present neighbours."""
    ids = vectors["id"].to_numpy()
    order = np.argsort(ids)
    ids, data, worst = ids[order], matrix(vectors["vector"])[order], vectors["worst"].to_numpy()[order]
    centre, member = pairs["id"].to_numpy(), np.searchsorted(ids, pairs["other"].to_numpy())
    order = np.argsort(centre, kind="stable")
    found = []
    for group in np.split(member[order], np.flatnonzero(np.diff(centre[order])) + 1):
        group = np.unique(group)
        scores = data[group] @ data[group].T
        np.fill_diagonal(scores, -np.inf)
        a, b = np.nonzero(scores > worst[group][:, None])
        found.append((group[a], group[b], scores[a, b]))
    a, b, score = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((b, -score, a))
    a, b, score = a[order], b[order], score[order]
    new = np.r_[True, (np.diff(a) != 0) | (np.diff(b) != 0)][:len(a)]
    a, b, score = a[new], b[new], score[new]
    near = np.arange(len(a)) - np.searchsorted(a, a) < DEGREE
    return _edges(ids[a[near]], ids[b[near]], score[near])


def neighbour_graph(vectors: DataFrame, dimensions: int, settled: float = SETTLED) -> DataFrame:
    """``DEGREE`` near neighbours of every vector, as ``id``, ``other``, ``score`` and the ``round`` that found them.

    Rounds go on until one changes at most the share ``settled`` of all links. How many
    vectors one may introduce is bounded, as some are neighbours of very many.
    """
    graph = stored(best(merged(first_graph(vectors, dimensions).withColumn("round", F.lit(0))), DEGREE), "graph")
    blocks = -(-vectors.count() // BLOCK_ROWS)
    some = Window.partitionBy("id").orderBy(F.xxhash64("id", "other"))
    for number in count(1):
        near = best(graph, SAMPLE)
        back = near.select(F.col("other").alias("id"), F.col("id").alias("other")) \
                   .withColumn("_rank", F.row_number().over(some)).filter(F.col("_rank") <= SAMPLE)
        pairs = near.select("id", "other").union(back.select("id", "other")) \
                    .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
        worst = graph.groupBy("id").agg(F.when(F.count("*") == DEGREE, F.min("score")).otherwise(-np.inf).alias("worst"))
        known = vectors.join(worst, "id", "left").fillna(-np.inf, ["worst"])
        found = in_blocks(pairs, known, introduce).withColumn("round", F.lit(number))
        graph = stored(best(merged(graph.union(found)), DEGREE), "graph")
        if graph.filter(F.col("round") == number).count() <= settled * graph.count():
            return graph


def score_pairs(pairs: pa.Table, vectors: pa.Table) -> pa.Table:
    """Inner products of pairs, in double precision."""
    ids, data = vectors["id"].to_numpy(), matrix(vectors["vector"])
    order = np.argsort(ids)
    a, b = (order[np.searchsorted(ids, pairs[name].to_numpy(), sorter=order)] for name in ("id", "other"))
    scores = np.concatenate([np.einsum("ij,ij->i", data[a[at:at + 8192]].astype(np.float64), data[b[at:at + 8192]].astype(np.float64))
                             for at in range(0, len(a), 8192)])
    return _edges(pairs["id"].to_numpy(), pairs["other"].to_numpy(), scores).append_column("round", pairs["round"])


def search(queries: DataFrame, graph: DataFrame, vectors: DataFrame, settled: float = SETTLED) -> DataFrame:
    """``id``, ``other`` and ``score`` of the ``BEAM`` nearest vectors found for each query ``id``, itself included.

    A query is a vector of the graph and starts at itself. Each round looks at the
    neighbours of the vectors that the last one added to the nearest. The walk ends
    when these are at most the share ``settled`` of all that are nearest.
    """
    blocks = -(-queries.count() // BLOCK_ROWS)
    links = graph.select(F.col("id").alias("other"), F.col("other").alias("next"))
    found = queries.select("id", F.col("id").alias("other"), F.lit(0).alias("round"))
    for number in count(1):
        fresh = found.filter(F.col("round") == number - 1)
        reached = fresh.join(links, "other").select("id", F.col("next").alias("other"), F.lit(number).alias("round")) \
                       .union(found.select("id", "other", "round")) \
                       .groupBy("id", "other").agg(F.min("round").alias("round")) \
                       .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
        found = stored(best(in_blocks(reached, vectors, score_pairs, f"{EDGE}, round int"), BEAM), "found")
        if found.filter(F.col("round") == number).count() <= settled * found.count():
            return found.drop("round")


def nearest(embeddings: DataFrame, is_query, n: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of up to ``n`` near vectors of each query.

    Needs ``vec_id`` and ``embedding``; other columns are left out. Vectors that are
    NULL, zero or hold a NULL or non-finite number take no part, nor do rows without
    an id. Neither do vectors of another length than most. Equal vectors are searched for once and share what is found; of ties the
    smaller id comes first. Repeated ids count once per vector.
    """
    whole = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = embeddings.select("vec_id", F.col("embedding").alias("vector")).dropna().distinct() \
                     .filter(F.forall("vector", lambda x: F.coalesce(whole(x), F.lit(False))) & F.exists("vector", lambda x: x != 0))
    rows = stored(rows, "vectors")
    vectors = stored(rows.groupBy("vector").agg(F.min("vec_id").alias("id")), "distinct-vectors")
    length = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if length is None:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    vectors = vectors.filter(F.size("vector") == length["length"])
    members = stored(rows.join(vectors, "vector").select("vec_id", "id"), "members")
    graph = neighbour_graph(vectors, length["length"])
    queries = members.filter(is_query("vec_id")).select(F.col("vec_id").alias("query_id"), "id")
    found = search(queries.select("id").distinct(), graph, vectors)
    # One more than n of each group of equal vectors, as the query may be among them.
    few = Window.partitionBy("id").orderBy("vec_id")
    offered = members.withColumn("_n", F.row_number().over(few)).filter(F.col("_n") <= n + 1).drop("_n") \
                     .withColumnRenamed("id", "other")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return queries.join(found, "id").join(offered, "other").filter("query_id <> vec_id") \
                  .withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= n) \
                  .select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth embedding."""
    return nearest(read_table(spark, data_dir, "embeddings"), lambda vec_id: F.col(vec_id) % 20 == 0, 20)
