"""Finding stretches of text that occurred before, anywhere in a corpus.

A window is a fixed number of consecutive units (bytes or words) of a document.
To compare all windows of a corpus without moving them all, each window is
represented by the gram inside it whose hash is lowest: equal windows choose the
same one. Neighbouring windows mostly share it and make up a piece. Pieces meet by
gram, as hashes: equal ones settle that way. Only where different pieces share a
gram is their text fetched, to find the windows that they have in common.
Where very many do, their windows meet one by one instead, as hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_lake.llm.tables import stored
from retail_lake.llm.words import utf8_texts

CHUNK = 1 << 19  # units looked at together; longer documents are cut, with windows whole
MANY = 1024      # different pieces with one gram that are compared in one task
_ODD = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)
_UNNAMED = (1 << 63) - 1


class Units(NamedTuple):
    """How a text is cut into units: ``split`` it, ``hash`` the units, ``join`` some of them again."""

    split: Callable[[bytes], list[bytes] | bytes]
    hash: Callable[[list[bytes] | bytes], np.ndarray]
    join: Callable[[list[bytes] | bytes], bytes]
    window: int
    gram: int


class Segment(NamedTuple):
    """Units of one document, from number ``start`` on."""

    doc_id: int
    row: int
    start: int
    units: list[bytes] | bytes


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * _ODD
    return x ^ (x >> _HALF)


def gram_hashes(units: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive units, put together from stretches of 1, 2, 4, ... units."""
    whole, done, part, width = None, 0, _mix(units + _ODD), 1
    while True:
        if size & width:
            whole = part if whole is None else _mix(whole[:len(part) - done] * _ODD + part[done:])
            done += width
        if done == size:
            return whole
        part, width = _mix(part[:-width] * _ODD + part[width:]), 2 * width


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the lowest (then first) of every ``width`` consecutive values."""
    def lower(a: tuple, gap: int) -> tuple:
        n = len(a[0]) - gap
        later = a[0][gap:] < a[0][:n]
        return np.where(later, a[0][gap:], a[0][:n]), np.where(later, a[1][gap:], a[1][:n])

    best, size = (values, np.arange(len(values), dtype=np.int32)), 1
    while 2 * size <= width:
        best, size = lower(best, size), 2 * size
    return lower(best, width - size)[1] if width > size else best[1]


def chunks(batches: Iterator[pa.RecordBatch], units: Units) -> Iterator[list[Segment]]:
    """Documents in groups of about ``CHUNK`` units; those without a whole window are left out."""
    segments, size = [], 0
    for batch in batches:
        for doc_id, row, text in zip(batch["_id"].to_pylist(), batch["_row"].to_pylist(), utf8_texts(batch["text"])):
            split = units.split(text)
            for start in range(0, len(split) - units.window + 1, CHUNK):
                segments.append(Segment(doc_id, row, start, split[start:start + CHUNK + units.window - 1]))
                size += len(segments[-1].units)
                if size >= CHUNK:
                    yield segments
                    segments, size = [], 0
    if segments:
        yield segments


def pieces_of(segments: list[Segment], units: Units) -> dict[str, np.ndarray]:
    """Every piece of the documents: hashes of its gram and its text, start and size, and where the gram lies in it."""
    segments = sorted(segments, key=lambda s: (s.doc_id, s.row, s.start))
    symbols = np.concatenate([units.hash(s.units) for s in segments])
    grams = gram_hashes(symbols, units.gram)
    chosen = lowest(grams, units.window - units.gram + 1)
    sizes = np.array([len(s.units) for s in segments])
    ends = sizes.cumsum()
    segment = np.repeat(np.arange(len(segments)), sizes)[:len(chosen)]
    inside = np.flatnonzero(np.arange(len(chosen)) + units.window <= ends[segment])
    edge = np.flatnonzero((np.diff(chosen[inside]) != 0) | (np.diff(inside) > 1))
    first, last = inside[np.r_[0, edge + 1]], inside[np.r_[edge, len(inside) - 1]]
    # The first and the last window overlap, so together they stand for the whole piece.
    whole = gram_hashes(symbols, units.window)
    text = _mix(_mix(whole[first]) + whole[last]) + (last - first).astype(np.uint64)
    doc_id, row, shift = (np.array(x)[segment[first]] for x in ([s.doc_id for s in segments], [s.row for s in segments],
                                                                np.array([s.start for s in segments]) - ends + sizes))
    return {"gram": grams[chosen[first]].view(np.int64), "text": text.view(np.int64), "doc_id": doc_id,
            "row": row, "start": first + shift, "size": last - first + units.window, "at": chosen[first] - first}


PLACE = "doc_id long, row long, start long, size long, at long"


def compared_pieces(docs: DataFrame, units: Units) -> DataFrame:
    """Pieces that may be repeated; ``at`` is NULL where the same piece lies earlier, and so all of its windows do.

    Otherwise the piece is the first of its kind, others have the same gram, and
    ``at`` is the gram's place in it; ``many`` tells if these are more than ``MANY``. Equal pieces within a chunk settle before the
    shuffle, so a text that fills the corpus doesn't fill the task that it goes to.
    """
    limit = MANY

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in chunks(batches, units):
            found = pieces_of(segments, units)
            _, first = np.unique(found["text"], return_index=True)
            again = np.ones(len(found["text"]), bool)
            again[first] = False
            # Settled rows need no partner; a key of their own spreads them evenly.
            found["gram"] = np.where(again, found["text"] + found["start"] + found["row"], found["gram"])
            found["at"] = np.where(again, -1, found["at"])
            yield pa.record_batch(found)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Pieces of the last gram wait until it ends or has many; ``number`` counts them all.
        waiting, number, before = [], 0, (None, None)
        for batch in batches:
            gram, text, at = (batch[name].to_numpy() for name in ("gram", "text", "at"))
            if not len(gram):
                continue
            settled = at < 0
            new_gram = np.r_[gram[0] != before[0], gram[1:] != gram[:-1]] | settled
            new_text = new_gram | np.r_[text[0] != before[1], text[1:] != text[:-1]]
            before = gram[-1], text[-1]
            kinds = np.flatnonzero(new_text & ~settled)
            places = pa.Table.from_batches([batch.select(["doc_id", "row", "start", "size", "at"])])
            group = np.r_[np.zeros(sum(map(len, waiting)), np.int64), new_gram[kinds].cumsum()]
            counts = np.bincount(new_gram[kinds].cumsum(), minlength=1)
            counts[0] += number
            number, size = counts[-1], counts[group]
            rows = pa.concat_tables([*waiting, places.take(pa.array(kinds))])
            open_ended = (group == len(counts) - 1) & (size <= limit)
            waiting = [rows.filter(pa.array(open_ended))]
            ready = ~open_ended & (size > 1)
            yield from rows.filter(pa.array(ready)).append_column("many", pa.array(size[ready] > limit)).to_batches()
            again = places.take(pa.array(np.flatnonzero(settled | ~new_text)))
            yield from again.set_column(4, "at", pa.nulls(len(again), pa.int64())) \
                            .append_column("many", pa.array(np.zeros(len(again), bool))).to_batches()
        if number > 1:
            for rows in waiting:
                yield from rows.append_column("many", pa.array(np.zeros(len(rows), bool))).to_batches()

    dealt = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_UNNAMED)).alias("_id"), "_row", "text") \
                .mapInArrow(pieces, f"gram long, text long, {PLACE}").repartition("gram")
    return dealt.sortWithinPartitions("gram", "text", "doc_id", "row", "start").mapInArrow(compared, f"{PLACE}, many boolean")


def at_places(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``docs`` that have ``places``, with a list of these."""
    lists = places.groupBy(F.col("row").alias("_at"), F.col("doc_id").alias("_id")) \
                  .agg(F.collect_list(F.struct("start", "size", "at")).alias("places"))
    return docs.join(lists.hint("shuffle_hash"), F.col("_row") == F.col("_at"))


def repeated_windows(docs: DataFrame, places: DataFrame, units: Units) -> DataFrame:
    """``row``, ``start`` and ``size`` of stretches at ``places`` made of windows that also start earlier at one.

    Windows are dealt by their own hashes, so no task gets all the text around a
    gram; there are 128 bits of these, as windows may be many. Equal ones within a
    chunk settle before the shuffle.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Segment]]:
        found, size = [], 0
        for batch in batches:
            for doc_id, row, text, places in zip(batch["_id"].to_pylist(), batch["_row"].to_pylist(),
                                                 utf8_texts(batch["text"]), batch["places"]):
                split = units.split(text)
                for start, length in zip(*(places.values.field(name).to_pylist() for name in ("start", "size"))):
                    found.append(Segment(doc_id, row, start, split[start:start + length]))
                    size += length
                    if size >= CHUNK:
                        yield found
                        found, size = [], 0
        if found:
            yield found

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in segments(batches):
            found.sort(key=lambda s: (s.doc_id, s.row, s.start))
            sizes = np.array([len(s.units) for s in found])
            ends = sizes.cumsum()
            symbols = np.concatenate([units.hash(s.units) for s in found])
            hashes, more = gram_hashes(symbols, units.window), gram_hashes(_mix(symbols ^ _ODD), units.window)
            segment = np.repeat(np.arange(len(found)), sizes)[:len(hashes)]
            inside = np.flatnonzero(np.arange(len(hashes)) + units.window <= ends[segment])
            first = np.zeros(len(hashes), bool)
            first[inside[np.unique(hashes[inside], return_index=True)[1]]] = True
            again = inside[~first[inside]]
            edge = np.flatnonzero(np.diff(again) > 1)
            a, b = again[np.r_[0, edge + 1][:len(again)]], again[np.r_[edge, len(again) - 1][:len(again)]]
            at = np.r_[np.flatnonzero(first), a]
            doc_id, row, start = (np.array(x)[segment[at]] for x in zip(*[(s.doc_id, s.row, s.start) for s in found]))
            yield pa.record_batch({
                "window": hashes[at].view(np.int64) + np.where(first[at], 0, row + at), "more": more[at].view(np.int64),
                "again": pa.array(~first[at]),
                "doc_id": doc_id, "row": row, "start": start + at - (ends - sizes)[segment[at]],
                "size": np.r_[np.zeros(len(at) - len(a), np.int64), b - a] + units.window})

    kind = "window long, more long, again boolean, doc_id long, row long, start long, size long"
    order = Window.partitionBy("window", "more", "again").orderBy("doc_id", "row", "start")
    return at_places(docs, places).mapInArrow(windows, kind).withColumn("_rank", F.row_number().over(order)) \
                                  .filter("again or _rank > 1").select("row", "start", "size")


def piece_texts(docs: DataFrame, places: DataFrame, units: Units) -> DataFrame:
    """``gram`` and ``piece`` as text for the pieces at ``places``, with their ``doc_id``, ``row`` and ``start``."""
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, row, text, found in zip(batch["_id"].to_pylist(), batch["_row"].to_pylist(),
                                                utf8_texts(batch["text"]), batch["places"]):
                split = units.split(text)
                start, size, at = (found.values.field(name).to_numpy() for name in ("start", "size", "at"))
                cut = lambda first, length: [units.join(split[a:b]) for a, b in zip(first.tolist(), (first + length).tolist())]
                yield pa.record_batch({"gram": pa.array(cut(start + at, units.gram), pa.binary()),
                                       "piece": pa.array(cut(start, size), pa.binary()),
                                       "doc_id": np.full(len(start), doc_id), "row": np.full(len(start), row), "start": start})

    return at_places(docs, places).mapInArrow(texts, "gram binary, piece binary, doc_id long, row long, start long")


class Pieces(NamedTuple):
    """Pieces of text in the order of their grams, then documents, then places."""

    gram: list[bytes]
    text: list[bytes]
    row: np.ndarray
    start: np.ndarray


Repeats = Iterator[tuple[np.ndarray, np.ndarray]]


def common_windows(dealt: DataFrame, find: Callable[[Pieces], Repeats], units: Units, at_once: int = 8192) -> DataFrame:
    """``row``, ``start`` and ``size`` of stretches made of windows that also start in an earlier piece.

    ``dealt`` holds pieces in order, those with equal grams in one partition.
    ``find`` gets whole groups of equal grams and gives, for each window that
    occurred before, its piece's number and its place there.
    """
    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(table: pa.Table) -> Iterator[pa.RecordBatch]:
            pieces = Pieces(table["gram"].to_pylist(), table["piece"].to_pylist(),
                            table["row"].to_numpy(), table["start"].to_numpy())
            for piece, place in find(pieces):
                if len(piece):
                    edge = np.flatnonzero((np.diff(piece) != 0) | (np.diff(place) != 1))
                    a, b = np.r_[0, edge + 1], np.r_[edge, len(piece) - 1]
                    yield pa.record_batch({"row": pieces.row[piece[a]], "start": pieces.start[piece[a]] + place[a],
                                           "size": place[b] - place[a] + units.window})

        waiting: list[pa.Table] = []
        for batch in batches:
            for at in range(0, batch.num_rows, at_once):
                whole = pa.concat_tables([*waiting, pa.Table.from_batches([batch.slice(at, at_once)])])
                last = pa.compute.equal(whole["gram"], whole["gram"][-1])
                done = whole.num_rows - pa.compute.sum(last).as_py()  # the last gram may go on
                if done:
                    yield from found(whole.slice(0, done))
                waiting = [whole.slice(done)]
        if waiting:
            yield from found(waiting[0])

    return dealt.mapInArrow(stretches, "row long, start long, size long")


def with_repeats(docs: DataFrame, units: Units, deal: Callable[[DataFrame], DataFrame],
                 find: Callable[[Pieces], Repeats]) -> DataFrame:
    """``docs`` with ``_stretches``: start and size of the parts made of windows that also start earlier.

    NULL if there are none. ``deal`` brings pieces with equal grams together and in
    order. The texts are shuffled once: all joins below read the same exchange.

    Ids may be missing or occur twice, so stretches belong to numbered rows. The
    numbers are stored with the rows, as they could differ when worked out again.
    """
    # Inner joins ask for a row number that isn't NULL; asked for here, it leaves one exchange to all joins.
    docs = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "documents").filter("_row is not null")
    places = stored(compared_pieces(docs, units), "pieces")
    partners = piece_texts(docs, places.filter("at is not null and not many"), units)
    stretches = places.filter("at is null").select("row", "start", "size") \
                      .union(common_windows(deal(partners), find, units)) \
                      .union(repeated_windows(docs, places.filter("at is not null and many"), units))
    lists = stretches.groupBy(F.col("row").alias("_at")).agg(F.collect_list(F.struct("start", "size")).alias("_stretches"))
    return docs.join(lists.hint("shuffle_hash"), F.col("_row") == F.col("_at"), "left").drop("_row", "_at")


def covered(stretches: pa.Scalar, size: int) -> np.ndarray:
    """Which of ``size`` units lie in a stretch."""
    steps = np.zeros(size + 1, np.int64)
    if stretches.is_valid:
        start, length = (stretches.values.field(name).to_numpy() for name in ("start", "size"))
        np.add.at(steps, np.minimum(start, size), 1)
        np.add.at(steps, np.minimum(start + length, size), -1)
    return steps[:-1].cumsum() > 0
