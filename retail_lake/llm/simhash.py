"""Near-duplicate texts by SimHash fingerprints.

Each text gets 64 bits, a majority vote over the hashes of its shingles. Texts
whose fingerprints differ in few bits are linked. Fingerprints meet when they
share enough blocks of bits, which linked ones must; within such a group, a
table of distances to reference fingerprints rules out most pairs, as two
fingerprints can't lie closer than their distances to any reference differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.llm.components import connected_components
from retail_lake.llm.tables import read_table, stored
from retail_lake.llm.words import utf8_texts

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
REFERENCES = 16
TILE_ROWS = 4096  # a group of fingerprints is compared in tiles of about this many


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text in lower case (A-Z); 0 without words."""
    words = text.lower().split()  # bytes split at ASCII white space and lower only A-Z
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of every text as a signed long; NULL counts as empty."""
    def of_batch(texts: pa.Array) -> pa.Array:
        found = (fingerprint(t, shingle_words) for t in utf8_texts(texts))
        return pa.array(np.fromiter(found, np.uint64, len(texts)).view(np.int64))

    return F.arrow_udf(of_batch, "long")(text)


def block_masks(max_bits: int) -> list[int]:
    """Masks that keep some blocks of the 64 bits; fingerprints within ``max_bits`` agree under one of them.

    With three blocks more than bits that may differ, three blocks stay equal.
    """
    edges = np.linspace(0, 64, max_bits + 4).astype(int).tolist()
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(kept) for kept in combinations(blocks, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of ``a`` and ``b``, in place; a label is the smallest row of its group."""
    while len(a):
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        np.minimum.at(labels, high, low)
        while not np.array_equal(labels, flat := labels[labels]):
            labels[:] = flat
        apart = labels[a] != labels[b]
        a, b = a[apart], b[apart]


def linked_rows(group: np.ndarray, prints: np.ndarray, max_bits: int, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of fingerprints that join all that are linked within each group, one pair per row at most."""
    distances = np.bitwise_count(prints[:, None] ^ references).astype(np.int8)
    order = np.lexsort((distances[:, 0], group))
    group, prints, distances = group[order], prints[order], distances[order]
    labels, rows, gap = np.arange(len(prints)), np.arange(len(prints)), 1
    # In the order of the first distance, a row is done once its next partner is too far.
    while len(rows := rows[rows + gap < len(prints)]):
        rows = rows[(group[rows] == group[rows + gap]) & (distances[rows + gap, 0] - distances[rows, 0] <= max_bits)]
        a = rows[labels[rows] != labels[rows + gap]]
        a = a[np.abs(distances[a] - distances[a + gap]).max(axis=1, initial=0) <= max_bits]
        a = a[np.bitwise_count(prints[a] ^ prints[a + gap]) <= max_bits]
        join_labels(labels, a, a + gap)
        gap += 1
    joined = np.flatnonzero(labels != np.arange(len(labels)))
    return prints[joined], prints[labels[joined]]


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` between the distinct ``print`` values that join all within ``max_bits`` of each other.

    Groups with many fingerprints are dealt to tiles, so that each pair still
    meets in one of them and no task holds a whole group.
    """
    masks = F.array(*map(F.lit, block_masks(max_bits)))
    keys = prints.select("print", F.posexplode(masks).alias("mask", "bits")) \
                 .select("print", "mask", F.col("print").bitwiseAND(F.col("bits")).alias("key"))
    shared = keys.groupBy("mask", "key").agg(F.count("*").alias("n")).filter("n > 1")
    tiles = F.ceil(F.col("n") / TILE_ROWS).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int")
    dealt = keys.join(shared, ["mask", "key"]).withColumn("tiles", tiles).withColumn("own", own) \
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))) \
                .select(F.xxhash64("mask", "key", F.least("own", "other"), F.greatest("own", "other")).alias("tile"), "print")
    references = np.random.default_rng(0).integers(0, 1 << 64, REFERENCES, np.uint64)

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(tile: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
            pairs = linked_rows(tile, prints.view(np.uint64), max_bits, references)
            return pa.RecordBatch.from_arrays([pa.array(p.view(np.int64)) for p in pairs], ["a", "b"])

        tile, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            tile = np.concatenate([tile, batch["tile"].to_numpy()])
            prints = np.concatenate([prints, batch["print"].to_numpy()])
            if len(tile):
                whole = np.searchsorted(tile, tile[-1])  # the last tile may go on in the next batch
                yield linked(tile[:whole], prints[:whole])
                tile, prints = tile[whole:], prints[whole:]
        yield linked(tile, prints)

    return dealt.repartition("tile").sortWithinPartitions("tile").mapInArrow(links, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed long) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that a chain of links reaches. Needs
    ``doc_id`` and ``text``; other columns are left out. Texts without words,
    NULL included, share fingerprint 0 and are linked like any other. A row
    without an id joins its group but never names it; repeated rows stay.
    """
    marked = stored(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("print")), "fingerprints")
    prints = stored(marked.groupBy("print").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(prints.select("print"), max_bits))
    joined = prints.join(groups, prints["print"] == groups["node"], "left") \
                   .select("print", "least", F.coalesce("component", "print").alias("component"))
    named = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    named = stored(joined.join(named, "component").select(F.col("print").alias("_print"), "component_id"), "components")
    return marked.join(named, marked["print"] == named["_print"]) \
                 .select("doc_id", F.col("print").alias("fingerprint"), "component_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
