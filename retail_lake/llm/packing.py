"""Packing tokenized documents into training sequences of one length.

Documents arrive one by one and go to the open sequence whose new fill level
keeps the levels most even: the sum of the squared numbers of open sequences per
level stays smallest. Gaps of every size then remain on offer, and most
sequences end up full.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from retail_lake.llm.tables import read_table
from retail_lake.llm.tokens import ID, word_encoder
from retail_lake.llm.words import utf8_texts

WINDOW = 2048
END_OF_DOCUMENT = 1
MAX_OPEN = 4096
TEXTS_AT_ONCE = 256
TASK_BITS = 40  # sequence numbers of one task


class Piece(NamedTuple):
    """Consecutive ids of one document."""

    doc_id: object
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID.itemsize

    def cut(self, at: int) -> tuple[Piece, Piece]:
        border = at * ID.itemsize
        return self._replace(ids=self.ids[:border]), self._replace(start=self.start + at, ids=self.ids[border:])


class Packer:
    """Open sequences by fill level, and the number of them at each level."""

    def __init__(self, window: int, max_open: int = MAX_OPEN) -> None:
        self.window, self.max_open = window, max_open
        self.counts = np.zeros(window + 1, np.int64)
        self.open: dict[int, list[list[Piece]]] = {}

    def level_for(self, length: int) -> int:
        """Fill level that ``length`` more ids should join; 0 opens a sequence."""
        before, after = self.counts[:self.window - length + 1], self.counts[length:]
        change = 2 * (after - before) + 2
        change[0] -= 1   # an empty level isn't counted,
        change[-1] -= 1  # and neither is a full one
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        return len(change) - 1 - int(change[::-1].argmin())  # the fullest of the best

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a document, cutting off whole sequences first; yields the sequences that are full."""
        while piece.length > self.window:
            whole, piece = piece.cut(self.window)
            yield [whole]
        level = self.level_for(piece.length)
        pieces = self.open[level].pop() if level else []
        pieces.append(piece)
        self.counts[level] -= level > 0
        level += piece.length
        if level == self.window:
            yield pieces
            return
        self.counts[level] += 1
        self.open.setdefault(level, []).append(pieces)
        if self.counts.sum() > self.max_open:
            yield from self.close()

    def close(self) -> Iterator[list[Piece]]:
        """End all open sequences: the emptiest are cut up to fill the others, so one gap remains at most."""
        waiting = deque(pieces for level in sorted(self.open, reverse=True) for pieces in self.open[level])
        self.open, self.counts = {}, np.zeros_like(self.counts)
        while waiting:
            pieces = waiting.popleft()
            gap = self.window - sum(piece.length for piece in pieces)
            while gap and waiting:
                piece = waiting[-1].pop()
                if piece.length > gap:
                    piece, rest = piece.cut(gap)
                    waiting[-1].append(rest)
                if not waiting[-1]:
                    waiting.pop()
                pieces.append(piece)
                gap -= piece.length
            yield pieces


def pack(docs: DataFrame, tokenizer_json: str, window: int = WINDOW, end: int = END_OF_DOCUMENT) -> DataFrame:
    """One row per piece of a document: where it comes from, where it lies, and its ``ids``.

    ``ids`` are little-endian unsigned 32-bit numbers. A document's ids are those
    of its text and then ``end``; every id lies in one piece. ``sequence_id`` and
    ``offset`` tell the place; offsets are gapless. Each task packs its own part of
    ``docs`` and leaves at most one sequence unfilled for every ``MAX_OPEN`` it has opened.

    Needs ``doc_id`` and ``text``; other columns are left out. A NULL or empty
    text gives ``end`` alone. Repeated rows are packed as often as they occur.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder, mark = word_encoder(tokenizer_json), np.array([end], ID).tobytes()
        for batch in batches:
            rows = zip(batch["doc_id"], utf8_texts(batch["text"]))
            while some := list(islice(rows, TEXTS_AT_ONCE)):
                for (doc_id, _), ids in zip(some, encoder.encode([text for _, text in some])):
                    yield Piece(doc_id.as_py(), len(ids) // ID.itemsize + 1, 0, ids + mark)

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Piece]]:
        packer = Packer(window)
        for piece in pieces(batches):
            yield from packer.add(piece)
        yield from packer.close()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbered = enumerate(sequences(batches), TaskContext.get().partitionId() << TASK_BITS)
        while some := list(islice(numbered, 512)):
            found = [(p, number, offset) for number, packed in some
                     for p, offset in zip(packed, np.cumsum([0, *(p.length for p in packed)]).tolist())]
            yield pa.RecordBatch.from_pylist(
                [{"doc_id": p.doc_id, "start": p.start, "length": p.length, "doc_tokens": p.doc_tokens,
                  "sequence_id": number, "offset": offset, "ids": p.ids} for p, number, offset in found], arrow)

    numbers = ["start", "length", "doc_tokens", "sequence_id", "offset"]
    schema = T.StructType([docs.schema["doc_id"], *(T.StructField(name, T.LongType()) for name in numbers),
                           T.StructField("ids", T.BinaryType())])
    arrow = to_arrow_schema(schema)
    return docs.select("doc_id", "text").mapInArrow(rows, schema)


def read_tokenizer(folder: str, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's definition, which then travels to the tasks; ``folder`` need only exist on the driver."""
    with open(os.path.join(folder, name), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document's tokens lie in the packed sequences, with a checksum of each piece."""
    packed = pack(read_table(spark, data_dir, "documents"), read_tokenizer(os.environ["TOKENIZER_DIR"]))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
