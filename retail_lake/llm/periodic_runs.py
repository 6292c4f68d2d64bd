"""Finding stretches of text that repeat one passage over and over.

A run is a stretch of words that repeats with some period, at least twice, and
that no neighbouring word extends. Runs are found while the words of a text arrive.
Whenever a block of 1, 2, 4, 8, ... words is complete, it becomes a catcher: it
waits for its next copy. The distance to the copy is a possible period. From then
on each new word is compared with the one a period before it, until they differ;
the stretch in between is the run that the squares along it (a passage
followed by itself) merge into.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lake.llm.words import utf8_texts

LEAST_WORDS = 12
Run = tuple[int, int, int]


def word_runs(words: Sequence[bytes], least: int = LEAST_WORDS) -> list[Run]:
    """``start``, ``length`` and smallest ``period`` of every run of at least ``least`` words, in order.

    Any half of a square with period p holds a complete block of size s, where
    2s - 1 <= p <= 4s - 2. So a block only has to be compared with windows that far
    ahead, and each window with two blocks. Blocks and windows have
    names: equal ones the same, put together from the names of their halves. A
    window without a name equals no block, nor does any longer one that ends there.
    Time and memory grow with n log n at worst.
    """
    ids: dict[bytes, int] = {}
    text = [ids.setdefault(word, len(ids) + 1) for word in words]
    named = len(ids) + 1
    names: dict[int, int] = {}
    windows = [text]  # per size, the name of the window that ends at each word; 0 if it has none
    followed: dict[int, int] = {}  # period: start of the stretch that has it so far
    found: dict[tuple[int, int], int] = {}

    def finish(period: int, end: int) -> None:
        start = followed.pop(period)
        if end - start >= max(least, 2 * period):
            found[start, end] = min(period, found.get((start, end), period))

    def follow(period: int, start: int) -> None:
        """Take up a period from a block at ``start`` on, unless a run that is known has it as a multiple."""
        for known, begin in followed.items():
            if begin <= start and not period % known:
                return
        while start and text[start - 1] == text[start - 1 + period]:
            start -= 1
        followed[period] = start

    last = before_last = 0
    for end, name in enumerate(text, 1):
        if followed:
            for period in [p for p in followed if text[end - 1 - p] != name]:
                finish(period, end - 1)
        # Single words are the smallest blocks; the last two are in reach.
        if last == name:
            follow(1, end - 2)
        if before_last == name:
            follow(2, end - 3)
        half, level, size = last, 0, 2
        before_last, last = last, name
        while end >= size:
            if end % size:
                name = names.get(half << 32 | name)
                if not name:
                    break
            else:
                name = names.setdefault(half << 32 | name, named)
                named += 1
            level += 1
            if level == len(windows):
                windows.append([0] * len(text))
            same_size = windows[level]
            same_size[end - 1] = name
            nearest = (end - 2 * size + 1) // size * size  # where the nearest block in reach ends
            if nearest > 0:
                if same_size[nearest - 1] == name:
                    follow(end - nearest, nearest - size)
                if nearest > size and same_size[nearest - size - 1] == name:
                    follow(end - nearest + size, nearest - 2 * size)
            half = same_size[end - size - 1] if end > size else 0
            size *= 2
    for period in list(followed):
        finish(period, len(text))
    return sorted((start, end - start, period) for (start, end), period in found.items())


def collapse(words: Sequence[bytes], runs: Sequence[Run]) -> bytes:
    """The words joined by single spaces, each run cut down to its first period unless another run drops that too."""
    kept, done = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[done:start]
        done = max(done, end)
    return b" ".join([*kept, *words[done:]])


def with_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with ``runs`` (start, length and period in words), ``n_words`` and ``collapsed``, the text without repetitions.

    Needs ``text``; columns named like the added ones are replaced. A NULL text has
    no words, so no runs and an empty ``collapsed``. Each row is worked on alone, so
    repeated rows get equal results and nothing is shuffled.
    """
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for text in utf8_texts(texts):
            words = text.split()
            runs = word_runs(words, least)
            rows.append({"runs": [dict(zip(("start", "length", "period"), run)) for run in runs], "n_words": len(words),
                         "collapsed": collapse(words, runs).decode()})
        return pa.array(rows, kind)

    place = pa.struct({name: pa.int64() for name in ("start", "length", "period")})
    kind = pa.struct({"runs": pa.list_(place), "n_words": pa.int64(), "collapsed": pa.string()})
    result = F.arrow_udf(find, "runs array<struct<start:long,length:long,period:long>>, n_words long, collapsed string")
    return docs.withColumn("_found", result("text")) \
               .withColumns({name: F.col(f"_found.{name}") for name in ("runs", "n_words", "collapsed")}).drop("_found")


def longest_run(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``start``, ``length`` and ``period`` of the longest of its ``runs``, of equal ones the first."""
    order = F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))
    return docs.withColumn("_longest", F.array_min(order)).withColumns({
        "start": F.col("_longest.start"), "length": -F.col("_longest.shorter"), "period": F.col("_longest.period")}).drop("_longest")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one with its exponent, and digests of all runs and of the collapsed text."""
    found = longest_run(with_runs(docs.select("doc_id", "text")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "start", "length", "period",
        F.floor(1000 * F.col("length") / F.col("period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
