"""Mixing corpus sources to target weights.

Every source gets a target number of words. A document of a source is then
taken ``floor(rate)`` times, where ``rate`` is the target over the source's
size, plus once more with a probability equal to the fraction. The draw is a
hash of the document id and a seed, so reruns agree. Chance alone would leave
sources of few or very unequal documents far from their targets; so several seeds
are tried for each source, and the one that comes nearest is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.llm.tables import read_table, stored
from retail_lake.llm.words import word_count
from retail_lake.operators.enrich import bounded_broadcast
from retail_lake.operators.vendor import gapless_ids

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEEDS = 64
SOURCE_BROADCAST_ROWS = 100_000


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words of each source, from rows of ``_source`` and ``_size``.

    Sources in code point order (NULL last) weigh ``weights``, repeating, and
    share the words of the whole corpus. No target exceeds ``max_repeats``
    times its source; what a source cannot take is shared by the others.
    """
    sources = sizes.groupBy("_source").agg(F.sum("_size").alias("_source_size")) \
                   .withColumn("_unnamed", F.col("_source").isNull())
    sources = gapless_ids(sources, ["_unnamed", "_source"], "_rank")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("_rank") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = stored(sources.select("_source", "_source_size", weight.alias("_weight"),
                                    (F.col("_source_size") * max_repeats).alias("_most")), "sources")
    level = words_per_weight(sources)
    share = F.col("_weight") * F.lit(level)
    return sources.select("_source", "_source_size", F.least(share, F.col("_most").cast("double")).alias("_target"))


def words_per_weight(sources: DataFrame) -> float:
    """Words that one unit of weight gets once no target exceeds its limit.

    Each round hands out what the sources already at their limit leave over.
    The level only rises, and it stays once no further source reaches its limit.
    """
    level = -1.0
    while True:
        full = F.col("_most") <= F.col("_weight") * F.lit(level)
        sums = sources.agg(F.sum("_source_size").alias("all"),
                           F.sum(F.when(full, F.col("_most"))).alias("full"),
                           F.sum(F.when(~full, F.col("_weight"))).alias("weight")).first()
        if not sums["weight"]:
            return max(level, 0.0)
        raised = (sums["all"] - (sums["full"] or 0)) / sums["weight"]
        if raised <= level:
            return level
        level = raised


def uniform_draw(key: Column, seed: Column) -> Column:
    """A number in [0, 1) that depends on ``key`` and ``seed`` only."""
    return F.pmod(F.xxhash64(key, seed), F.lit(1 << 53)) / F.lit(float(1 << 53))


def copy_rate() -> Column:
    """How often a source's documents are taken on average."""
    return F.when(F.col("_source_size") > 0, F.col("_target") / F.col("_source_size")).otherwise(0.0)


def with_seeds(targets: DataFrame, sizes: DataFrame, seeds: int = SEEDS) -> DataFrame:
    """``targets`` with the ``_seed`` whose extra copies bring each source nearest to its target; of ties the smallest.

    ``sizes`` has ``_id``, ``_source`` and ``_size`` of every document. All seeds are
    tried in one aggregate, whose rows are sums per source before they are shuffled.
    """
    fraction = copy_rate() - F.floor(copy_rate())
    drawn = [F.sum(F.when(uniform_draw(F.col("_id"), F.lit(seed)) < fraction, F.col("_size")).otherwise(0)).alias(f"_{seed}")
             for seed in range(seeds)]
    sums = sizes.join(bounded_broadcast(targets, SOURCE_BROADCAST_ROWS), sizes["_source"].eqNullSafe(targets["_source"])) \
                .groupBy(targets["_source"], "_source_size", "_target").agg(*drawn)
    misses = [F.struct(F.abs(F.col(f"_{seed}") - fraction * F.col("_source_size")), F.lit(seed).alias("seed"))
              for seed in range(seeds)]
    return sums.select("_source", "_source_size", "_target", F.array_min(F.array(*misses))["seed"].alias("_seed"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                seeds: int = SEEDS) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    Needs ``doc_id``, ``source`` and ``text``; columns of ``docs`` named like
    the added ones are replaced. A NULL or empty text has size 0 and follows
    its source's rate. NULL is a source of its own. Rows with the same id,
    repeated rows included, draw alike. An empty table gives an empty result.
    """
    sized = docs.withColumn("size", word_count(F.col("text")))
    sizes = stored(sized.select(F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_size")),
                   "sizes")
    targets = stored(with_seeds(source_targets(sizes, weights, max_repeats), sizes, seeds), "targets")
    extra = uniform_draw(F.col("doc_id"), F.col("_seed")) < copy_rate() - F.floor(copy_rate())
    return (sized.join(bounded_broadcast(targets, SOURCE_BROADCAST_ROWS), F.col("source").eqNullSafe(F.col("_source")))
                 .withColumns({"source_size": F.col("_source_size"), "target": F.col("_target"),
                               "copies": F.floor(copy_rate()) + extra.cast("long")})
                 .drop("_source", "_source_size", "_target", "_seed"))


def repeated(mixed: DataFrame) -> DataFrame:
    """Each row of ``mixed`` as often as its ``copies`` say."""
    return mixed.withColumn("copies", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).drop("copies")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's target."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
