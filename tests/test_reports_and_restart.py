import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from retail_lake.sinks.tables import Lake

GAP_DAYS_SQL = """
WITH days AS (SELECT vendor_id, TRY_CAST(sale_date AS DATE) AS day FROM vendor_revenue_feed),
expected AS (SELECT vendor_id, CAST(unnest(generate_series((SELECT min(day) FROM days), (SELECT max(day) FROM days),
                                                           INTERVAL 1 DAY)) AS DATE) AS missing_date
             FROM (SELECT DISTINCT vendor_id FROM days))
SELECT *, count(*) OVER (PARTITION BY vendor_id) AS vendor_gap_days
FROM expected e WHERE NOT EXISTS (FROM days d WHERE d.vendor_id = e.vendor_id AND d.day = e.missing_date)"""


def test_tables_outlive_the_catalog(spark, tmp_path):
    """A session that starts with an empty catalog goes on with the tables on storage."""
    rows = lambda *values: spark.createDataFrame([(v,) for v in values], "n int")
    first = Lake(spark, str(tmp_path), "before_restart")
    first.overwrite(rows(9), "raw", "sales")
    first.overwrite(rows(1, 2), "raw", "sales")
    first.append(spark.createDataFrame([(3, "new")], "n int, note string"), "raw", "sales")
    second = Lake(spark, str(tmp_path), "after_restart")
    second.append(rows(4), "raw", "sales")
    assert sorted(map(tuple, second.read("raw", "sales").collect()), key=str) == [(1, None), (2, None), (3, "new"), (4, None)]
    assert not second.exists("raw", "other")
