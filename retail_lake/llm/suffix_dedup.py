"""Removing repeated byte strings with sorted suffixes.

The suffixes that start where a string may be repeated are range-partitioned by
their leading bytes: Spark samples them to choose the borders. Equal leading
bytes never lie on both sides of a border, so each task sorts its suffixes alone.
Neighbours that agree over the whole length are repeats.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.llm import repeats
from retail_lake.llm.tables import read_table
from retail_lake.llm.words import utf8_texts

MATCH_BYTES = 100
GRAM_BYTES = 20


def byte_units(match_bytes: int = MATCH_BYTES, gram_bytes: int = GRAM_BYTES) -> repeats.Units:
    return repeats.Units(bytes, lambda text: np.frombuffer(text, np.uint8).astype(np.uint64), bytes, match_bytes, gram_bytes)


def equal_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes that agree with another over ``length`` bytes, group by group, in their given order.

    Multikey quicksort with 8 bytes as one character: suffixes are sorted by one
    character at a time, and only those still equal to another go on to the next.
    Returns their numbers and whether each is the first of its group. ``length``
    is at least 8.
    """
    characters = np.ndarray(max(len(data) - 7, 0), ">u8", data, strides=(1,))
    rest, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for at in [*range(0, length - 8, 8), length - 8]:
        character = characters[starts[rest] + at]
        order = np.lexsort((character, group))
        rest, group, character = rest[order], group[order], character[order]
        new = np.r_[True, (np.diff(group) != 0) | (character[1:] != character[:-1])][:len(rest)]
        alone = new & np.r_[new[1:], True][:len(rest)]
        rest, group = rest[~alone], new.cumsum()[~alone]
    return rest, np.r_[True, np.diff(group) != 0][:len(rest)]


def earlier_windows(length: int) -> Callable[[repeats.Pieces], repeats.Repeats]:
    """Finder of windows whose ``length`` bytes also start in an earlier piece."""
    def find(pieces: repeats.Pieces) -> repeats.Repeats:
        data = np.frombuffer(b"".join(pieces.text), np.uint8)
        sizes = np.fromiter(map(len, pieces.text), np.int64, len(pieces.text))
        windows = sizes - length + 1
        piece = np.repeat(np.arange(len(sizes)), windows)
        place = np.arange(len(piece)) - np.repeat(windows.cumsum() - windows, windows)
        rest, first = equal_suffixes(data, (sizes.cumsum() - sizes)[piece] + place, length)
        again = np.sort(rest[~first])
        yield piece[again], place[again]

    return find


def by_leading_bytes(pieces: DataFrame) -> DataFrame:
    return pieces.repartitionByRange("gram").sortWithinPartitions("gram", "doc_id", "row", "start")


def remove_repeated_bytes(docs: DataFrame, match_bytes: int = MATCH_BYTES, gram_bytes: int = GRAM_BYTES) -> DataFrame:
    """``docs`` with ``kept`` (binary), the UTF-8 text without repeats, ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes if some string of ``match_bytes`` over it also starts earlier: in
    a document with a smaller id, or before in the same one. Repeats are judged on
    the input. A cut can fall inside a character, so ``kept`` is binary.

    Needs ``doc_id`` and ``text``; columns named like the added ones are replaced. A
    NULL text counts as empty. Rows with the same id follow each other in a fixed
    order, and rows without one come last.
    """
    units = byte_units(match_bytes, gram_bytes)
    found = repeats.with_repeats(docs, units, by_leading_bytes, earlier_windows(match_bytes))

    def cut(texts: pa.Array, stretches: pa.Array) -> pa.Array:
        rows = []
        for text, marked in zip(utf8_texts(texts), stretches):
            gone = repeats.covered(marked, len(text))
            spans = int(np.count_nonzero(np.diff(gone, prepend=False) & gone))
            kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text
            rows.append({"kept": kept, "n_bytes": len(text), "n_removed": int(gone.sum()), "n_spans": spans})
        return pa.array(rows, kind)

    names = ("n_bytes", "n_removed", "n_spans")
    kind = pa.struct({"kept": pa.binary(), **{name: pa.int64() for name in names}})
    result = F.arrow_udf(cut, "kept binary, n_bytes long, n_removed long, n_spans long")
    return found.withColumn("_cut", result("text", "_stretches")) \
                .withColumns({name: F.col(f"_cut.{name}") for name in ("kept", *names)}).drop("_cut", "_stretches")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once byte strings that occurred before are gone."""
    found = remove_repeated_bytes(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
