"""Removing repeated passages with suffix automata.

A suffix automaton recognises every passage of the texts it was built from. While
a text streams through it, the matching statistics tell at each word how many
words up to there occurred before; from the least length on, they are removed.

One automaton of a whole corpus fits no machine, and sending many to every
document would cost the square of the corpus. So the corpus is sharded by content:
text around a repeated gram of words goes to the task of that gram, which holds
the small automaton of the earlier texts around it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.llm import repeats
from retail_lake.llm.tables import read_table
from retail_lake.llm.words import utf8_texts

MATCH_WORDS = 20
GRAM_WORDS = 6


def _word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def word_units(match_words: int = MATCH_WORDS, gram_words: int = GRAM_WORDS) -> repeats.Units:
    return repeats.Units(bytes.split, _word_hashes, b" ".join, match_words, gram_words)


class SuffixAutomaton:
    """Recognises all word sequences inside the texts added so far."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, following: dict[bytes, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _suffix(self, state: int, word: bytes) -> int:
        """State of the longest known text that ends with ``word`` after a suffix of ``state``."""
        while state >= 0 and word not in self.next[state]:
            state = self.link[state]
        if state < 0:
            return 0
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        # ``target`` also stands for longer texts: the shorter ones get a state of their own.
        twin = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = twin
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = twin
            state = self.link[state]
        return twin

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._suffix(last, word)
                continue
            new, state = self._state(self.length[last] + 1, {}, 0), last
            while state >= 0 and word not in self.next[state]:
                self.next[state][word] = new
                state = self.link[state]
            self.link[new] = self._suffix(state, word) if state >= 0 else 0
            last = new

    def matches(self, words: list[bytes]) -> Iterator[int]:
        """Matching statistics: length of the longest known text that ends at each word."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield length


def known_passages(pieces: repeats.Pieces, match_words: int) -> repeats.Repeats:
    """Windows of ``match_words`` that an automaton of the earlier pieces with the same gram recognises."""
    for _, group in groupby(range(len(pieces.gram)), pieces.gram.__getitem__):
        numbers = list(group)
        automaton = SuffixAutomaton()
        for i in numbers if len(numbers) > 1 else ():
            words = pieces.text[i].split()
            lengths = np.fromiter(automaton.matches(words), np.int64, len(words))
            places = np.flatnonzero(lengths >= match_words) - match_words + 1
            if len(places) <= len(words) - match_words and i != numbers[-1]:
                automaton.add(words)
            yield np.full(len(places), i), places


def remove_repeated_passages(docs: DataFrame, match_words: int = MATCH_WORDS, gram_words: int = GRAM_WORDS) -> DataFrame:
    """``docs`` with ``kept``, the words that stay joined by single spaces, ``n_words`` and ``n_removed``.

    A word goes if some ``match_words`` consecutive words over it also start
    earlier: in a document with a smaller id, or before in the same one. Repeats
    are judged on the input.

    Needs ``doc_id`` and ``text``; columns named like the added ones are replaced. A
    NULL text has no words. Rows with the same id follow each other in a fixed
    order, and rows without one come last.
    """
    units = word_units(match_words, gram_words)
    by_gram = lambda pieces: pieces.repartition("gram").sortWithinPartitions("gram", "doc_id", "row", "start")
    found = repeats.with_repeats(docs, units, by_gram, lambda pieces: known_passages(pieces, match_words))

    def cut(texts: pa.Array, stretches: pa.Array) -> pa.Array:
        rows = []
        for text, marked in zip(utf8_texts(texts), stretches):
            words = text.split()
            gone = repeats.covered(marked, len(words)).tolist()
            kept = b" ".join(word for word, out in zip(words, gone) if not out)
            rows.append({"kept": kept.decode(), "n_words": len(words), "n_removed": sum(gone)})
        return pa.array(rows, kind)

    kind = pa.struct({"kept": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()})
    result = F.arrow_udf(cut, "kept string, n_words long, n_removed long")
    return found.withColumn("_cut", result("text", "_stretches")) \
                  .withColumns({name: F.col(f"_cut.{name}") for name in ("kept", "n_words", "n_removed")}) \
                  .drop("_cut", "_stretches")


def documents_without_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document once passages that occurred before are gone."""
    found = remove_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
