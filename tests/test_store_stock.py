"""The topic stream: order of arrival, restarts and repeated batches don't change the result."""

import datetime as dt
import json
import random

import pytest

from retail_lake.plans import stock as stock_jobs
from retail_lake.session import shared_folder
from retail_lake.sinks.tables import Lake
from retail_lake.streaming import store_stock
from tests.conftest import assert_same_rows, data_dir

UTC = dt.timezone.utc
SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestamp_type int"


def test_stock_of_every_store(spark, duck):
    assert_same_rows(stock_jobs.store_stock_run(spark, data_dir("sf0.01")), duck, stock_jobs.STORE_STOCK_SQL)


def made_up_events(rng, n):
    """Events of a few stores in any order, some delivered twice and some without what counts."""
    start = dt.datetime(2025, 1, 1)
    events = []
    for i in range(n):
        event = {"event_id": f"E{i}", "timestamp": (start + dt.timedelta(minutes=rng.randrange(600))).isoformat(),
                 "store_id": f"S{rng.randrange(3)}", "product_id": rng.randrange(3), "quantity": rng.randrange(50),
                 "event_kind": rng.choice(["contagem", "reposicao", "venda", "venda", "venda", "other"])}
        if rng.random() < 0.05:
            event[rng.choice(list(event))] = None
        events += [json.dumps(event)] * rng.choice([1, 1, 1, 2])
    rng.shuffle(events)
    return events


def expected(values):
    state = {}
    for e in map(json.loads, sorted(set(values))):
        if None not in [e[c] for c in ("timestamp", "store_id", "product_id", "quantity", "event_kind")]:
            state.setdefault((e["store_id"], e["product_id"]), []).append((e["timestamp"], e["quantity"], e["event_kind"]))
    result = set()
    for key, events in state.items():
        at, stock = max([(t, q) for t, q, kind in events if kind == "contagem"], default=(None, None))
        if at:
            stock += sum({"reposicao": q, "venda": -q}.get(kind, 0) for t, q, kind in events if t > at)
        result.add((*key, stock, at, len(events)))
    return result


def test_late_events_restarts_and_repeated_batches(spark, monkeypatch):
    rng = random.Random(3)
    values = made_up_events(rng, 150)
    lake = Lake.scratch(spark, "store_stock_test")
    landing = f"{shared_folder(spark)}/topic-{rng.random()}"
    update = store_stock.update_stock

    def land(part, offset):
        rows = [(None, v.encode(), "t", 0, offset + i, dt.datetime(2025, 1, 2, tzinfo=UTC), 0) for i, v in enumerate(part)]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)

    def drain(lake):
        store_stock.stream_topic(lake, spark.readStream.schema(SCHEMA).parquet(landing), f"{lake.root}/_checkpoints/topic")

    def stopped(lake, number):
        update(lake, number)
        raise RuntimeError("stopped before the batch was committed")

    for i in range(3):
        land(values[i::3], 1000 * i)
        if i == 1:
            monkeypatch.setattr(store_stock, "update_stock", stopped)
            with pytest.raises(Exception, match="stopped"):
                drain(lake)
            monkeypatch.setattr(store_stock, "update_stock", update)
        lake = Lake(spark, lake.root, f"{lake.namespace}_{i}")  # as after a restart
        drain(lake)
    assert lake.read(*store_stock.TOPIC).count() == len(values)
    got = {(r["store_id"], r["product_id"], r["stock"], r["counted_at"] and r["counted_at"].isoformat(), r["events"])
           for r in store_stock.store_stock(lake).collect()}
    assert got == expected(values)
