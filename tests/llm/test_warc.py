import datetime as dt
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from retail_lake.llm import warc
from retail_lake.session import shared_folder

SCHEMA = "page_id long, url string, html string, captured_at timestamp, record_type string"


def captures(spark, pages):
    # Times fall in an order of their own.
    day = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, url, html, day + dt.timedelta(hours=(i or 0) * 7 % 50), "own") for i, url, html in pages], SCHEMA)


def indexed(spark, pages, name):
    return warc.archive_and_index(captures(spark, pages), f"{shared_folder(spark)}/{name}-{random.random()}")


def expected(pages):
    first = {}
    for i, _, html in sorted((p for p in pages if p[0] is not None), key=lambda p: p[0]):
        first.setdefault(html, i)
    result = []
    for i, _, html in pages:
        payload = (html or "").encode()
        again = len(payload) >= 100 and first.get(html, i) != i
        result.append((i, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", first[html] if again else None))
    return sorted(result, key=repr)


COLUMNS = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]


@pytest.mark.parametrize("runs", [0, 1, 2, 7, 8])
def test_merging_keeps_order(runs):
    rng = random.Random(runs)
    lists = [sorted((rng.randrange(9),) for _ in range(rng.randrange(12))) for _ in range(runs)]
    merged = [(lists[run][place], run, place) for run, place in warc.LoserTree(lists)]
    assert merged == sorted((item, run, place) for run, items in enumerate(lists) for place, item in enumerate(items))


def test_sites_stay_together():
    urls = ["http://www.b.org/x?q=1", "https://a.b.org:8080", "http://b.org/x", "http://[bad", ""]
    assert [warc.url_key(url) for url in urls] == ["org,b)/x?q=1", "org,b,a:8080)/", "org,b)/x", "http://[bad", ")/"]


def test_archives_give_back_all_captures_in_order(spark, monkeypatch):
    monkeypatch.setattr(warc, "RANGE_ENTRIES", 60)
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 1)
    rng = random.Random(1)
    # Invented pages: copies, a payload that looks like a record, and one that most captures share.
    texts = ["é" * 50, "x" * 99, "y" * 100, "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 9, *(str(rng.random()) * 40 for _ in range(60))]
    pages = [(i, f"http://s{rng.randrange(5)}.example.org/{rng.randrange(9)}", texts[int(rng.random() ** 3 * len(texts))]) for i in range(400)]
    rows = indexed(spark, pages, "many").collect()
    assert sorted((tuple(row[c] for c in COLUMNS) for row in rows), key=repr) == expected(pages)
    places = [(row["url_key"], row["captured_at"], row["page_id"]) for row in rows]
    assert places == sorted(places)
    # The index says where each record lies.
    content = {r["path"]: r["content"] for r in spark.read.format("binaryFile").load(sorted({r["archive"] for r in rows})).collect()}
    for row in rows[::40]:
        record = content[row["archive"]][row["offset"]:row["offset"] + row["length"]]
        assert f"<{warc.RECORD_ID}{row['page_id']}>".encode() in record and record.startswith(b"WARC/1.1\r\n")


def test_odd_rows_and_empty_tables(spark):
    long = "z" * 3_000_000
    pages = [(1, None, None), (2, "", ""), (3, "a\r\nb: c", "<p>"), (4, "http://x.y", long), (5, "http://x.y", long), (5, "http://x.y", long),
             (None, "http://x.y", long), (None, "http://x.y", "w" * 200)]
    found = indexed(spark, pages, "odd")
    assert sorted((tuple(row[c] for c in COLUMNS) for row in found.collect()), key=repr) == expected(pages)
    assert indexed(spark, [], "none").count() == 0


def test_damage_is_noticed(spark):
    folder = f"{shared_folder(spark)}/damaged-{random.random()}"
    warc.write_archives(captures(spark, [(1, "http://x.y", "payload")]), f"{folder}/whole")
    changed = spark.read.option("lineSep", warc.END).text(f"{folder}/whole").select(F.replace("value", F.lit("payload"), F.lit("pay1oad")))
    changed.coalesce(1).write.option("lineSep", warc.END).text(f"{folder}/changed")
    with pytest.raises(Exception, match="damaged record"):
        warc.capture_runs(spark, f"{folder}/changed").collect()
