"""Typing, normalisation, version choice and rules on small hand-built rows (odd rows included)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from retail_lake.functions.parsing import parse_date, parse_decimal, parse_int, parse_local_datetime_utc
from retail_lake.functions.rules import failed_rules, sales_rules
from retail_lake.functions.text import canonical_region, plain_region
from retail_lake.operators import cleaning, sales, star, weather

RAW_SALES = ("order_id string, sale_date string, customer_id string, product_id string, product string, "
             "quantity string, amount string, region string, channel string, _ingest_ts timestamp, "
             "_source_file string")
T0 = dt.datetime(2025, 1, 1, 6, 0)
T1 = dt.datetime(2025, 1, 2, 6, 0)


def sale(order_id, amount="10.00", quantity="1", customer="5", date="2025-01-01", region="Sudeste",
         ts=T0, product="Mouse", source="a.csv"):
    return (order_id, date, customer, "1", product, quantity, amount, region, None, ts, source)


def test_region_spellings_collapse_to_one(spark):
    df = spark.createDataFrame([("SUDESTE",), (" sudeste ",), ("Sudeste",)], "region string")
    assert {r[0] for r in df.select(canonical_region("region")).collect()} == {"Sudeste"}


def test_hyphenated_region_plain_against_canonical(spark):
    df = spark.createDataFrame([("CENTRO-OESTE",), ("centro oeste",), ("Sul ",), ("\tNorte",)], "r string")
    rows = df.select("r", plain_region("r").alias("p"), canonical_region("r").alias("c")).collect()
    got = {r["r"]: (r["p"], r["c"]) for r in rows}
    assert got["CENTRO-OESTE"] == ("Centro-oeste", "Centro-Oeste")
    assert got["centro oeste"] == ("Centro Oeste", "Centro Oeste")
    assert got["Sul "][1] == "Sul "  # a no-break space is not trimmed
    assert got["\tNorte"][1] == "\tnorte"


def test_parsers_reject_junk(spark):
    df = spark.createDataFrame([("12", "149.90", "2025-02-28", "2025-01-01T10:00:00.123"),
                                ("abc", "149,90", "2025-02-30", "ontem"),
                                (" 7", "NaN", "28/02/2025", "2025-13-01T00:00:00"),
                                ("+3", "-5.00", "2025-1-5", "2025-01-01T10:00"),
                                ("12\n", "1e3", None, "")], "i string, d string, t string, ts string")
    rows = df.select(parse_int("i").alias("i"), parse_decimal("d").alias("d"), parse_date("t").alias("t"),
                     parse_local_datetime_utc("ts").alias("ts")).collect()
    assert [r["i"] for r in rows] == [12, None, None, 3, None]
    assert [r["d"] for r in rows] == [Decimal("149.90"), None, None, Decimal("-5.00"), None]
    assert [r["t"] for r in rows] == [dt.date(2025, 2, 28), None, None, None, None]
    assert rows[0]["ts"] is not None and rows[3]["ts"] is not None
    assert [r["ts"] for r in rows[1:3]] == [None, None] and rows[4]["ts"] is None


def test_reasons_name_every_failed_rule_in_order(spark):
    df = spark.createDataFrame([(Decimal("-5.00"), 1, None, dt.date(2025, 1, 1), "Sul"),
                                (None, 1, 3, dt.date(2025, 1, 1), "Sul"),
                                (Decimal("0.00"), 0, 3, dt.date(2025, 5, 16), "Exterior"),
                                (Decimal("1.00"), 100, 3, dt.date(2025, 5, 15), "Sul"),
                                (Decimal("1.00"), 101, 3, None, None)],
                               "amount decimal(12,2), quantity int, customer_id int, sale_date date, region string")
    reasons = [r[0] for r in df.select(failed_rules(sales_rules(dt.date(2025, 5, 15)))).collect()]
    assert reasons == ["valor_positivo; cliente_informado", "valor_positivo",
                       "valor_positivo; quantidade_valida; data_nao_futura; regiao_conhecida", "",
                       "quantidade_valida; data_nao_futura; regiao_conhecida"]


def test_amount_split_two_accepted_one_rejected(spark):
    raw = spark.createDataFrame([sale("P1", "100.0"), sale("P2", "-50.0"), sale("P3", "200.0")], RAW_SALES)
    flagged = sales.chosen_sales(raw, "2025-05-15")
    assert sales.accepted(flagged).count() == 2
    assert sales.rejected(flagged).count() == 1


def test_exact_copies_collapse(spark):
    rows = [sale("P1", "10.0"), sale("P1", "10.0"), sale("P2", "20.0")]
    raw = spark.createDataFrame(rows, RAW_SALES)
    assert cleaning.distinct_rows(raw).count() == 2
    assert sales.choose_versions(sales.type_sales(raw)).count() == 2


def test_newest_invalid_version_hides_older_valid_one(spark):
    raw = spark.createDataFrame([sale("P1", "10.00", ts=T0), sale("P1", "-1.00", ts=T1)], RAW_SALES)
    flagged = sales.chosen_sales(raw, "2025-05-15")
    assert sales.accepted(flagged).count() == 0
    assert [r["amount"] for r in sales.rejected(flagged).collect()] == [Decimal("-1.00")]


def test_tie_on_ingest_time_has_one_winner_under_any_partitioning(spark):
    rows = [sale("P1", "10.00"), sale("P1", "30.00"), sale("P1", "20.00"), sale("P1", None)]
    for parts in (1, 3, 7):
        raw = spark.createDataFrame(rows, RAW_SALES).repartition(parts)
        chosen = sales.choose_versions(sales.type_sales(raw)).collect()
        assert [r["amount"] for r in chosen] == [Decimal("30.00")]


def test_weather_bounds_are_inclusive(spark):
    raw = spark.createDataFrame([("2025-01-01", "Sul", 20.0, 0.0, 0, T0), ("2025-01-02", "Sul", 20.0, 0.0, 100, T0),
                                 ("2025-01-03", "Sul", 20.0, 0.0, 101, T0), ("2025-01-04", "Sul", 20.0, -0.1, 50, T0),
                                 ("2025-01-05", "Sul", None, 1.0, 50, T0), ("2025-01-06", "SUL", 20.0, None, 50, T0)],
                                "date string, region string, avg_temp double, rain_mm double, humidity_pct bigint, "
                                "_ingest_ts timestamp")
    flagged = weather.chosen_weather(raw)
    assert sorted(str(r["date"]) for r in weather.accepted(flagged).collect()) == ["2025-01-01", "2025-01-02"]
    assert weather.rejected(flagged).count() == 4


def test_product_categories_first_match_wins(spark):
    df = spark.createDataFrame([(1, "Cabo P2 para fone"), (2, "Monitor 24"), (3, None), (4, "Mousepad gamer"),
                                (5, "HEADSET Pro"), (6, "Hub USB")], "product_id int, product string")
    got = {r["product_id"]: r["category"] for r in star.dim_product(df).collect()}
    assert got == {1: "Audio", 2: "Outros", 3: "Outros", 4: "Perifericos", 5: "Audio", 6: "Acessorios"}


def test_product_name_is_least_spelling(spark):
    df = spark.createDataFrame([(1, "Mouse optico"), (1, "MOUSE OPTICO")], "product_id int, product string")
    assert star.dim_product(df).collect()[0]["product_name"] == "MOUSE OPTICO"


def test_calendar_of_a_sunday(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2024, 1, 8),)], "date date")
    rows = {r["date"]: r for r in star.dim_date(df).collect()}
    sunday = rows[dt.date(2024, 1, 7)]
    assert (sunday["weekday_name"], sunday["weekday_number"], sunday["weekend"]) == ("Sunday", 1, True)
    assert rows[dt.date(2024, 1, 8)]["weekend"] is False
    assert sunday["year_month"] == "2024-01" and sunday["quarter"] == 1


def test_unit_price_half_up_and_zero_quantity(spark):
    df = spark.createDataFrame([(Decimal("0.05"), 2), (Decimal("10.00"), 0), (Decimal("1.00"), None),
                                (Decimal("100.00"), 3)], "amount decimal(12,2), quantity int")
    got = [r[0] for r in df.select(star.unit_price(F.col("amount"), F.col("quantity"))).collect()]
    assert got == [Decimal("0.03"), None, None, Decimal("33.33")]


def test_macro_regions(spark):
    df = spark.createDataFrame([("Sudeste",), ("Sul",), ("Norte",), ("Exterior",)], "region string")
    got = {r["region"]: r["macro_region"] for r in star.dim_region(df).collect()}
    assert got == {"Sudeste": "Sul-Sudeste", "Sul": "Sul-Sudeste", "Norte": "Norte-Nordeste-Centro",
                   "Exterior": "Norte-Nordeste-Centro"}


def test_split_valid_null_handling(spark):
    from retail_lake.operators.quality import split_valid

    df = spark.createDataFrame([(1, 5), (2, None), (3, -1)], "id int, amount int")
    rules = {"positive": F.col("amount") > 0}
    ok, bad = split_valid(df, rules)
    assert [r["id"] for r in ok.collect()] == [1] and sorted(r["id"] for r in bad.collect()) == [2, 3]
    ok, bad = split_valid(df, rules, on_null="drop")
    assert [r["id"] for r in ok.collect()] == [1] and [r["id"] for r in bad.collect()] == [3]


def test_older_load_options_keep_raw_text_and_copies(spark):
    raw = spark.createDataFrame([sale("P1", region="SUDESTE "), sale("P1", region="SUDESTE ")], RAW_SALES)
    assert sales.chosen_sales(raw, "2025-05-15", normalize=False, dedup=False).count() == 2
    rows = sales.chosen_sales(raw, "2025-05-15", normalize=False).collect()
    assert rows[0]["region"] == "SUDESTE " and rows[0]["reason"] == "regiao_conhecida"
