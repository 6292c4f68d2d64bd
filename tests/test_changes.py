import datetime as dt

from retail_lake.operators.changes import apply_changes, changes_between

SCHEMA = "id int, day date, price double"


def test_changes_lead_from_one_state_to_the_other(spark):
    day = dt.date(2025, 1, 1)
    old = spark.createDataFrame([(1, day, 1.0), (2, day, None), (3, None, 3.0), (4, day, float("nan")), (5, day, 5.0)], SCHEMA)
    new = spark.createDataFrame([(1, day, 1.0), (2, day, 2.0), (3, None, 3.0), (4, day, float("nan")), (6, None, None)], SCHEMA)
    found = changes_between(old, new, ["id"])
    assert sorted((r["id"], r["change"], r["price"]) for r in found.collect()) == [(2, "update", 2.0), (5, "delete", 5.0), (6, "insert", None)]
    assert sorted(map(str, apply_changes(old, found, ["id"]).collect())) == sorted(map(str, new.collect()))
    assert changes_between(new, new, ["id"]).count() == 0
