"""Stock jobs: windowed flow, closed windows, topic ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.operators import stock, stockouts
from retail_lake.plans.daily import REGION_SQL
from retail_lake.sinks.tables import Lake
from retail_lake.sources.feeds import read_feed, stream_feed
from retail_lake.sources.kafka import EVENT_FIELDS, decode_events
from retail_lake.streaming.store_stock import store_stock, stream_topic
from retail_lake.streaming.stock_windows import LINEAGE, placed_in_regions, run_window_stream


def stock_flow_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """In, out and event count per 5-minute window, product and region over every event."""
    return stock.stock_flow(stock.stock_events(read_feed(spark, data_dir, "stock_feed")))


def stock_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closed windows of the raw stock events, read as a stream."""
    lake = Lake.scratch(spark, "stock_windows")
    events = read_feed(spark, data_dir, "stock_feed")
    return run_window_stream(lake, stream_feed(spark, data_dir, "stock_feed"), events, "business", "stock_windows",
                             f"{lake.root}/_checkpoints/stock_windows")


def regional_stock_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closed windows of all stock movement, with store-level events in the region of their store."""
    lake = Lake.scratch(spark, "regional_stock")
    events = read_feed(spark, data_dir, "stock_feed")
    placed = placed_in_regions(read_feed(spark, data_dir, "store_directory"), [c for c in events.columns if c not in LINEAGE])
    return run_window_stream(lake, stream_feed(spark, data_dir, "stock_feed"), events, "business", "regional_stock",
                             f"{lake.root}/_checkpoints/regional_stock", prepare=placed)


def latest_stock_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most recent closed stock windows."""
    return stock.latest_windows(stock.closed_windows(stock.stock_events(read_feed(spark, data_dir, "stock_feed"))), 20)


def ingest_stock_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every record of the stock event topic into the raw topic table."""
    lake = Lake.scratch(spark, "stock_messages")
    raw = stream_topic(lake, stream_feed(spark, data_dir, "stock_messages"), f"{lake.root}/_checkpoints/topic", keep_stock=False)
    return raw.select(*EVENT_FIELDS, "broker_ts", "partition", "offset", "event_ts", "_ingest_ts")


def store_stock_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stock of every product in every store, kept by the stream of the stock event topic."""
    lake = Lake.scratch(spark, "store_stock")
    stream_topic(lake, stream_feed(spark, data_dir, "stock_messages"), f"{lake.root}/_checkpoints/topic")
    return store_stock(lake)


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each product was out of stock in each store, and for how long."""
    events = decode_events(read_feed(spark, data_dir, "stock_messages"), "value")
    return stockouts.out_of_stock(stockouts.stock_levels(events))


# Expected rows in DuckDB SQL over the feed tables -------------------------------------

STOCK_EVENTS_SQL = """
events AS (
  SELECT *, timezone('UTC', CASE WHEN regexp_full_match(timestamp,
      '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]{1,9})?)?')
    THEN TRY_CAST(replace(timestamp, 'T', ' ') AS TIMESTAMP) END) AS event_ts
  FROM stock_feed),
valid AS (SELECT *, time_bucket(INTERVAL '5 minutes', event_ts) AS window_start FROM events WHERE event_ts IS NOT NULL)
"""

STOCK_FLOW_BATCH_SQL = f"""WITH {STOCK_EVENTS_SQL}
SELECT window_start, window_start + INTERVAL '5 minutes' AS window_end, product_id, region,
  CAST(sum(CASE WHEN direction = 'entrada' THEN quantity ELSE 0 END) AS BIGINT) AS qty_in,
  CAST(sum(CASE WHEN direction = 'saida' THEN quantity ELSE 0 END) AS BIGINT) AS qty_out,
  count(*) AS events
FROM valid GROUP BY window_start, product_id, region"""

STOCK_WINDOW_STREAM_SQL = f"""WITH {STOCK_EVENTS_SQL},
arrivals AS (SELECT _ingest_ts, max(event_ts) AS m FROM valid GROUP BY _ingest_ts),
marks AS (SELECT _ingest_ts, max(m) OVER (ORDER BY _ingest_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - INTERVAL '10 minutes' AS wm FROM arrivals),
counted AS (SELECT v.* FROM valid v JOIN marks k ON v._ingest_ts = k._ingest_ts
            WHERE k.wm IS NULL OR v.window_start + INTERVAL '5 minutes' > k.wm)
SELECT window_start, window_start + INTERVAL '5 minutes' AS window_end, product_id, region,
  CAST(sum(CASE WHEN direction = 'entrada' THEN quantity ELSE 0 END) AS BIGINT) AS qty_in,
  CAST(sum(CASE WHEN direction = 'saida' THEN quantity ELSE 0 END) AS BIGINT) AS qty_out,
  count(*) AS events
FROM counted GROUP BY window_start, product_id, region
HAVING window_start + INTERVAL '5 minutes' <= (SELECT max(event_ts) FROM valid) - INTERVAL '10 minutes'"""

COUNTING_EVENTS_SQL = """
parsed AS (
  SELECT CASE WHEN json_valid(decode(value)) THEN decode(value) END AS text FROM (SELECT DISTINCT value FROM stock_messages)),
events AS (
  SELECT text->>'store_id' AS store_id, TRY_CAST(text->>'product_id' AS INTEGER) AS product_id,
    TRY_CAST(text->>'quantity' AS INTEGER) AS quantity, text->>'event_kind' AS kind,
    timezone('UTC', CASE WHEN regexp_full_match(text->>'timestamp',
      '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]{1,9})?)?')
      THEN TRY_CAST(replace(text->>'timestamp', 'T', ' ') AS TIMESTAMP) END) AS event_ts
  FROM parsed),
counting AS (SELECT * FROM events WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
             AND kind IS NOT NULL AND event_ts IS NOT NULL)
"""

STORE_STOCK_SQL = f"""WITH {COUNTING_EVENTS_SQL},
counts AS (SELECT store_id, product_id, event_ts AS counted_at, quantity AS counted FROM counting WHERE kind = 'contagem'
           QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY event_ts DESC, quantity DESC) = 1)
SELECT store_id, product_id, any_value(counted) + coalesce(sum(CASE kind WHEN 'reposicao' THEN quantity WHEN 'venda' THEN -quantity ELSE 0 END)
         FILTER (WHERE event_ts > counted_at), 0) AS stock, any_value(counted_at) AS counted_at, count(*) AS events
FROM counting LEFT JOIN counts USING (store_id, product_id) GROUP BY store_id, product_id"""

# The stock at each time is worked out anew from all events up to then.
STOCKOUT_PERIODS_SQL = f"""WITH {COUNTING_EVENTS_SQL},
times AS (SELECT DISTINCT store_id, product_id, event_ts AS t FROM counting),
counted AS (SELECT t.*, max(c.event_ts) AS counted_at, arg_max(c.quantity, (c.event_ts, c.quantity)) AS counted
            FROM times t JOIN counting c ON c.store_id = t.store_id AND c.product_id = t.product_id AND c.kind = 'contagem' AND c.event_ts <= t.t
            GROUP BY ALL),
levels AS (SELECT c.store_id, c.product_id, c.t, any_value(c.counted)
             + coalesce(sum(CASE m.kind WHEN 'reposicao' THEN m.quantity WHEN 'venda' THEN -m.quantity END), 0) AS stock
           FROM counted c LEFT JOIN counting m ON m.store_id = c.store_id AND m.product_id = c.product_id
             AND m.event_ts > c.counted_at AND m.event_ts <= c.t GROUP BY ALL),
ends AS (SELECT l.*, (SELECT min(n.t) FROM levels n WHERE n.store_id = l.store_id AND n.product_id = l.product_id AND n.t > l.t AND n.stock > 0)
           AS out_until FROM levels l WHERE l.stock <= 0)
SELECT store_id, product_id, min(t) AS out_from, out_until, CAST(min(stock) AS BIGINT) AS lowest_stock
FROM ends GROUP BY store_id, product_id, out_until"""

REGIONAL_STOCK_SQL = f"""WITH {STOCK_EVENTS_SQL},
arrivals AS (SELECT _ingest_ts, max(event_ts) AS m FROM valid GROUP BY _ingest_ts),
marks AS (SELECT _ingest_ts, max(m) OVER (ORDER BY _ingest_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - INTERVAL '10 minutes' AS wm FROM arrivals),
counted AS (SELECT DISTINCT v.* EXCLUDE (_ingest_ts, _source_file) FROM valid v JOIN marks k ON v._ingest_ts = k._ingest_ts
            WHERE k.wm IS NULL OR v.window_start + INTERVAL '5 minutes' > k.wm),
placed AS (SELECT window_start, product_id, quantity, coalesce(direction, event_kind) AS movement, coalesce(c.region, s.region) AS place
           FROM counted c LEFT JOIN store_directory s ON c.store_id = s.store_id)
SELECT window_start, window_start + INTERVAL '5 minutes' AS window_end, product_id, {REGION_SQL.format(c="place")} AS region,
  CAST(sum(CASE WHEN movement IN ('entrada', 'reposicao') THEN quantity ELSE 0 END) AS BIGINT) AS qty_in,
  CAST(sum(CASE WHEN movement IN ('saida', 'venda') THEN quantity ELSE 0 END) AS BIGINT) AS qty_out,
  count(*) AS events
FROM placed GROUP BY 1, 2, 3, 4
HAVING window_start + INTERVAL '5 minutes' <= (SELECT max(event_ts) FROM valid) - INTERVAL '10 minutes'"""

LATEST_STOCK_WINDOWS_SQL = f"""SELECT window_start, window_end, product_id, region, qty_in, qty_out
FROM ({STOCK_WINDOW_STREAM_SQL})
ORDER BY window_start DESC, product_id ASC NULLS FIRST, region ASC NULLS FIRST LIMIT 20"""
