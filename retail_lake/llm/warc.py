"""Web archives: writing captures as WARC files, and a merged index of what they hold.

A capture whose payload was archived before is written as a revisit, a short record that
refers to the first one. Reading the archives back gives a run of index entries per file,
sorted by address and time. As in external sorting, the runs stay on storage and are then
merged: cut at common borders, each range of addresses is merged by a tournament of
its runs. So all captures of a page follow each other, whichever archives they are in.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.llm.tables import stored

LEAST_PAYLOAD = 100           # shorter payloads are always written out
ARCHIVE_BYTES = 16 << 20      # aimed-at size of one archive, which is read as a whole
COMMON_SHARE = 10_000         # a payload is common if one in so many captures has it
RANGE_ENTRIES = 200_000       # index entries merged in one task
BORDER_SAMPLE = 100           # sampled entries per range, to place the borders
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:capture:"
END = "\r\n\r\n"
ENTRY = ("url_key string, captured_at string, page_id long, url string, record_type string, payload_bytes long, "
         "payload_digest string, refers_to long, archive string, offset long, length long")
KEY = ("url_key", "captured_at", "page_id")


def with_originals(captures: DataFrame) -> DataFrame:
    """``captures`` with ``_html``, ``_digest``, ``_bytes`` and ``_first``, the smallest ``page_id`` with an equal payload.

    ``_first`` is NULL for short payloads and those that occur once. A payload that fills a
    good part of the table isn't sent to one task: there are at most ``COMMON_SHARE`` such,
    so these are broadcast.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    sized = captures.withColumn("_html", html).withColumn("_bytes", F.octet_length("_html").cast("long")) \
                    .withColumn("_digest", F.sha2("_html", 256))
    copies = sized.filter(F.col("_bytes") >= LEAST_PAYLOAD).groupBy("_digest") \
                  .agg(F.min("page_id").alias("_first"), F.count("*").alias("_copies")).filter("_copies > 1")
    copies = stored(copies, "payloads").withColumnRenamed("_digest", "_payload")
    common = F.col("_copies") > captures.count() / COMMON_SHARE
    known = sized.join(F.broadcast(copies.filter(common).select("_payload", F.col("_first").alias("_common"))),
                       F.col("_digest") == F.col("_payload"), "left").drop("_payload")
    # Rows that are settled get keys of their own, which spread them evenly.
    key = F.when(F.col("_common").isNull(), F.col("_digest")).otherwise(F.concat(F.lit("-"), F.xxhash64("page_id")))
    rest = copies.filter(~common).select("_payload", "_first").hint("shuffle_hash")
    return known.withColumn("_key", key).join(rest, F.col("_key") == F.col("_payload"), "left") \
                .withColumn("_first", F.coalesce("_common", "_first")).drop("_common", "_key", "_payload")


def write_archives(captures: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write every capture as a WARC/1.1 record into files of about ``archive_bytes`` in ``folder``.

    Needs ``page_id``, ``url``, ``html`` and ``captured_at`` (a timestamp). A NULL ``html`` is an
    empty payload, a NULL ``url`` leaves the address out, and line breaks in it are
    percent-encoded. Of equal payloads from ``LEAST_PAYLOAD`` bytes on, the one with the smallest
    ``page_id`` is written out and the others refer to it. Rows that repeat it whole are written out too.
    """
    page = with_originals(captures.select("page_id", "url", "html", "captured_at"))
    revisit = F.coalesce(F.col("_first") != F.col("page_id"), F.col("_first").isNotNull())
    line = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    F.lit("Content-Length: "), F.col("_bytes").cast("string"), F.lit(END))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("_html")))
    size = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("_bytes"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.lit(f"<{RECORD_ID}"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        line("WARC-Date", F.date_format(F.to_utc_timestamp("captured_at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.when(F.col("url").isNull(), "").otherwise(line("WARC-Target-URI", url)),
        line("WARC-Payload-Digest", F.lit("sha256:"), F.col("_digest")),
        F.when(revisit, F.concat(line("WARC-Profile", F.lit(REVISIT_PROFILE)),
                                 line("WARC-Refers-To", F.lit(f"<{RECORD_ID}"), F.col("_first").cast("string"), F.lit(">")))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", size.cast("string")), F.lit("\r\n"), block)
    mean = captures.agg(F.avg(F.coalesce(F.octet_length("html"), F.lit(0)))).first()[0] or 0
    # Spark ends each text with the separator, which is how a record has to end.
    page.select(record.alias("value")).write.option("lineSep", END) \
        .option("maxRecordsPerFile", max(1, int(archive_bytes / (mean + 600)))).text(folder)


def url_key(url: str) -> str:
    """An address in an order that keeps sites together: host from its end, then path, without scheme and ``www``."""
    try:
        parts = urlsplit(url)
        host, port = parts.hostname or "", parts.port
    except ValueError:  # not an address; it sorts as it is
        return url
    site = ",".join(reversed(host.removeprefix("www.").split(".")))
    return f"{site}{f':{port}' if port not in (None, 80, 443) else ''}){parts.path or '/'}{f'?{parts.query}' if parts.query else ''}"


def records(content: memoryview) -> Iterator[tuple[int, int, dict[str, str], memoryview]]:
    """Offset, length, header fields and content block of every record of an archive."""
    at = 0
    while at < len(content):
        head = re.compile(rb"\r\n\r\n").search(content, at)
        lines = str(content[at:head.start()], "utf-8").split("\r\n")
        if lines[0] != "WARC/1.1":
            raise ValueError(f"no record at offset {at}")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        end = head.end() + int(fields["Content-Length"])
        yield at, end - at, fields, content[head.end():end]
        at = end + len(END)


def index_entry(archive: str, at: int, length: int, fields: dict[str, str], block: memoryview) -> tuple:
    """What the index says of a record; a payload that is present has to match its digest."""
    head = re.compile(rb"\r\n\r\n").search(block)
    size = int(re.search(rb"Content-Length: ([0-9]+)", block[:head.start()])[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    payload = block[head.end():]
    if fields["WARC-Type"] == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record at offset {at} of {archive}")
    url, page = fields.get("WARC-Target-URI"), fields["WARC-Record-ID"][len(RECORD_ID) + 1:-1]
    refers = fields.get("WARC-Refers-To")
    return (url_key(url or ""), fields.get("WARC-Date", ""), int(page) if page else None, url, fields["WARC-Type"], size, digest,
            int(refers[len(RECORD_ID) + 1:-1]) if refers else None, archive, at, length)


def order(entry: tuple) -> tuple:
    """Address, time and ``page_id`` of an entry, a missing one last."""
    url, time, page = entry[:3]
    return url, time, page is None, page or 0


def capture_runs(spark: SparkSession, folder: str) -> DataFrame:
    """One sorted run of index entries per archive in ``folder``."""
    names = [field.split()[0] for field in ENTRY.split(", ")]

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                view = memoryview(content.as_buffer())
                entries = sorted((index_entry(path, *record) for record in records(view)), key=order)
                yield pa.RecordBatch.from_pylist([dict(zip(names, entry)) for entry in entries], kind)

    kind = pa.schema([(name, pa.int64() if field.endswith(" long") else pa.string()) for name, field in zip(names, ENTRY.split(", "))])
    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(runs, ENTRY)


class LoserTree:
    """Merges sorted lists: each inner node keeps the loser of its match, so a new item meets one rival per level."""

    def __init__(self, runs: list[list[tuple]]) -> None:
        self.runs, self.next = runs, [0] * len(runs)
        self.size = 1 << max(len(runs) - 1, 0).bit_length()
        self.heads = [run[0] if run else None for run in runs] + [None] * (self.size - len(runs))
        winners, self.losers = [0] * self.size + list(range(self.size)), [0] * self.size
        for node in range(self.size - 1, 0, -1):
            a, b = winners[2 * node:2 * node + 2]
            winners[node], self.losers[node] = (a, b) if self._wins(a, b) else (b, a)
        self.winner = winners[1]

    def _wins(self, a: int, b: int) -> bool:
        """Whether run ``a`` has the smaller next item, or an equal one and the smaller number."""
        x, y = self.heads[a], self.heads[b]
        return y is None or x is not None and (x < y or x == y and a < b)

    def __iter__(self) -> Iterator[tuple[int, int]]:
        """Number of the run and place in it of every item, in order."""
        while self.heads[self.winner] is not None:
            run = self.winner
            yield run, self.next[run]
            self.next[run] += 1
            self.heads[run] = self.runs[run][self.next[run]] if self.next[run] < len(self.runs[run]) else None
            node = (run + self.size) // 2
            while node:
                if self._wins(self.losers[node], run):
                    run, self.losers[node] = self.losers[node], run
                node //= 2
            self.winner = run


def merged_index(runs: DataFrame) -> DataFrame:
    """All entries of the runs in the order of address, time and ``page_id``, over all partitions.

    The borders between ranges come from a bounded sample of entries; as they are whole keys,
    a page with very many captures is divided too. Every run is cut at the borders and the
    parts of one range are merged in one task.
    """
    runs = stored(runs, "capture-runs")
    total = runs.count()
    ranges = -(-total // RANGE_ENTRIES) or 1
    share = min(1.0, BORDER_SAMPLE * ranges / max(total, 1))
    sample = sorted(order(row) for row in runs.select(*KEY).sample(share, seed=1).collect()) if ranges > 1 else []
    borders = [sample[len(sample) * i // ranges] for i in range(1, ranges)] if sample else []

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [order(key) for key in zip(*(batch[name].to_pylist() for name in KEY))]
            # A batch can hold the end of one archive's run and the start of the next.
            starts = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1]), len(keys)] if keys else []
            for first, last in zip(starts, starts[1:]):
                places = [first, *(bisect_left(keys, border, first, last) for border in borders), last]
                for number, (a, b) in enumerate(zip(places, places[1:])):
                    if a < b:
                        entries = batch.slice(a, b - a).to_struct_array()
                        yield pa.record_batch({"range": pa.array([number], pa.int32()),
                                               "entries": pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), entries)})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [pa.RecordBatch.from_struct_array(entries.values) for batch in batches for entries in batch["entries"]]
        if parts:
            table = pa.Table.from_batches(parts)
            keys = [[order(key) for key in zip(*(part[name].to_pylist() for name in KEY))] for part in parts]
            first = [0]
            for part in parts:
                first.append(first[-1] + len(part))
            yield from table.take(pa.array([first[run] + place for run, place in LoserTree(keys)])).combine_chunks().to_batches()

    dealt = runs.mapInArrow(cut, f"range int, entries array<struct<{ENTRY.replace(' ', ':').replace(',:', ',')}>>")
    return dealt.repartitionById(ranges, F.col("range")).mapInArrow(merge, ENTRY)


def archive_and_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write ``captures`` into archives in ``folder`` and read the merged index of these; see the two functions."""
    write_archives(captures, folder)
    return merged_index(capture_runs(captures.sparkSession, folder))
