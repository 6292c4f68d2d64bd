"""Counts that describe a text, and the ratios that quality models read from them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_lake.llm.words import utf8_texts

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_distinct_words", "n_capitals", "n_digits", "n_stops", "n_marks", "most_frequent")
FEATURES = ("length", "word length", "symbols", "repeated lines", "repeated words", "line length", "distinct words",
            "capitals", "digits", "full stops and commas", "other marks", "most frequent word")
COUNTS_TYPE = ", ".join(f"{name} long" for name in COUNTS)

SYMBOLS, STOPS, MARKS = b"#*$%&|<>", b".,", b"!?;:()[]{}\"'/\\=+_~^@`-"


def _bytes_of(*characters: bytes) -> np.ndarray:
    """One row per group of characters: 1 at the byte values that belong to it."""
    rows = np.zeros((len(characters), 256), np.int64)
    for row, group in zip(rows, characters):
        row[list(group)] = 1
    return rows


_FOLLOWING = bytes(range(0x80, 0xC0))  # later bytes of a character beyond ASCII
_GROUPS = _bytes_of(b" \t\n\x0b\x0c\r" + _FOLLOWING, SYMBOLS, bytes(range(65, 91)), bytes(range(48, 58)), STOPS, MARKS)


def repeated_words(words: list[bytes]) -> tuple[int, int, int]:
    """Words inside a 3-word window that occurs twice or more; distinct words; uses of the most frequent one."""
    if not words:
        return 0, 0, 0
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    covered = np.zeros(len(words), bool)
    if len(words) > 3:
        _, pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)
        _, windows, uses = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
        again = uses[windows] > 1
        for i in range(3):
            covered[i:len(again) + i] |= again
    return int(covered.sum()), len(number), int(np.bincount(ids).max())


def count_text(text: bytes) -> tuple[int, ...]:
    """The ``COUNTS`` of one UTF-8 text; words are runs of anything but ASCII white space."""
    bins = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    not_in_words, symbols, capitals, digits, stops, marks = (_GROUPS @ bins).tolist()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    words = text.split()
    repeats, distinct, most = repeated_words(words)
    return (len(words), len(text) - not_in_words, symbols, len(lines) - len(set(lines)), repeats,
            len(lines), distinct, capitals, digits, stops, marks, most)


def _count_batch(texts: pa.Array) -> pa.Array:
    rows = [count_text(text) for text in utf8_texts(texts)]
    columns = np.array(rows, np.int64).reshape(len(rows), len(COUNTS)).T
    return pa.StructArray.from_arrays([pa.array(column) for column in columns], names=list(COUNTS))


def text_counts(text: Column) -> Column:
    """Struct of the ``COUNTS`` of ``text``; NULL counts as empty."""
    return F.arrow_udf(_count_batch, COUNTS_TYPE)(text)


def features(counts: pa.StructArray) -> np.ndarray:
    """One row per text with the ``FEATURES``: ratios, so that long and short texts compare."""
    c = {name: counts.field(name).to_numpy(zero_copy_only=False).astype(float) for name in COUNTS}
    words, chars, lines = (np.maximum(c[name], 1) for name in ("n_words", "word_chars", "n_lines"))
    return np.column_stack([
        np.log1p(c["n_words"]), np.log1p(c["word_chars"] / words), c["n_symbols"] / chars, c["n_dup_lines"] / lines,
        c["n_repeat_words"] / words, np.log1p(c["n_words"] / lines), c["n_distinct_words"] / words,
        c["n_capitals"] / chars, c["n_digits"] / chars, c["n_stops"] / chars, c["n_marks"] / chars,
        c["most_frequent"] / words])


def labelled_counts(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``counts`` and ``label`` of at most ``max_rows`` labelled documents.

    The rows are those with the lowest hashes of their ids, so the choice depends
    neither on order nor on partitioning. Labels that are NULL take no part.
    """
    chosen = labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("double").alias("label")) \
                   .dropna().orderBy(F.xxhash64("_id"), "_id", "label").limit(max_rows)
    # At most max_rows pairs of numbers.
    return docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")) \
               .select(text_counts(F.col("text")).alias("counts"), "label")
