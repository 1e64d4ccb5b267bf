"""Column functions against plain Python: rounding, margins, calendar, draws, labels."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ledgerspark import schemas
from ledgerspark.functions import calendar, draws, ledger, money


def test_cents_round_half_up_like_decimal(spark):
    rng = random.Random(11)
    rows = [
        (Decimal(rng.randint(0, 10**9)) / 100, Decimal(rng.randint(10000, 20000)) / 10000)
        for _ in range(2000)
    ] + [(Decimal("0.10"), Decimal("1.1500")), (Decimal("2.675"), Decimal("1.0000"))]
    df = spark.createDataFrame(rows, "amount decimal(18,2), rate decimal(9,4)")
    got = [r[0] for r in df.select(money.to_cents(F.col("amount") * F.col("rate"))).collect()]
    expected = [(a * r).quantize(Decimal("0.01"), ROUND_HALF_UP) for a, r in rows]
    assert got == expected


def test_margin_and_share_round_half_up(spark):
    rng = random.Random(5)
    rows = [(Decimal(rng.randint(-10**8, 10**8)) / 100, Decimal(rng.randint(0, 10**8)) / 100) for _ in range(2000)]
    rows += [(Decimal("1.00"), Decimal("0.00")), (Decimal("0.00"), Decimal("0.00"))]
    rows += [(Decimal("-5000000000.00"), Decimal("0.01")), (Decimal("-9") * 10**20, Decimal("0.01"))]
    df = spark.createDataFrame(rows, "net decimal(28,2), revenue decimal(28,2)")
    got = df.select(
        money.margin_percent(F.col("net"), F.col("revenue")).alias("m"),
        money.margin_percent(F.col("net"), F.col("revenue"), schemas.WIDE_MARGIN).alias("wide"),
        money.share_percent(F.col("net"), F.col("revenue")).alias("s"),
    ).collect()
    for (net, revenue), row in zip(rows, got):
        if revenue > 0:
            expected = (net * 100 / revenue).quantize(Decimal("0.1"), ROUND_HALF_UP)
            assert row["wide"] == expected
            assert row["m"] == (expected if abs(expected) < Decimal("1e9") else None)
        else:
            assert row["m"] == Decimal("0.0")
        if revenue != 0:
            share = (net * 100 / revenue).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if abs(share) < Decimal("1e8"):
                assert row["s"] == share
        else:
            assert row["s"] is None


def test_calendar_keys_and_bounds(spark):
    cal = calendar.FiscalCalendar()
    days = [dt.date(2021, 12, 31), dt.date(2022, 1, 1), dt.date(2024, 2, 29), dt.date(2025, 12, 31), dt.date(2026, 1, 1), None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [tuple(r) for r in df.select(
        cal.period_key(F.col("d")), calendar.fiscal_year(F.col("d")), calendar.fiscal_period(F.col("d")),
        calendar.month_name(F.col("d")),
    ).collect()]
    assert got[0][0] is None and got[4][0] is None and got[5][0] is None
    assert got[1] == (1, "2022", "001", "January")
    assert got[2] == (26, "2024", "002", "February")
    assert got[3] == (48, "2025", "012", "December")


def test_utc_date_ignores_the_session_time_zone(spark):
    instant = dt.datetime(2024, 1, 31, 23, 30, tzinfo=dt.timezone.utc)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "Asia/Tokyo", "America/Los_Angeles"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(instant,)], "ts timestamp")
            assert df.select(calendar.utc_date(F.col("ts"))).first()[0] == dt.date(2024, 1, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_draws_stay_in_range_and_repeat(spark):
    df = spark.range(1, 20001).select(
        draws.pick(42, "x", F.col("id"), 7).alias("p"),
        draws.uniform(42, "u", F.col("id")).alias("u"),
        draws.choose(["a", "b", None], 42, "c", F.col("id")).alias("c"),
    ).cache()
    stats = df.agg(F.min("p"), F.max("p"), F.min("u"), F.max("u"), F.count_distinct("p")).first()
    assert (stats[0], stats[1], stats[4]) == (0, 6, 7)
    assert 0 < stats[2] < 0.001 and 0.999 < stats[3] < 1
    shares = {r["c"]: r["count"] / 20000 for r in df.groupBy("c").count().collect()}
    assert all(abs(v - 1 / 3) < 0.02 for v in shares.values()) and None in shares
    again = spark.range(1, 20001).repartition(3).select(draws.pick(42, "x", F.col("id"), 7).alias("p"))
    assert sorted(r[0] for r in again.collect()) == sorted(r[0] for r in df.select("p").collect())
    df.unpersist()


def test_document_numbers_and_labels(spark):
    df = spark.createDataFrame([(1, "gl_accounts"), (12345678901, "dim_company_code")], "id bigint, name string")
    got = [tuple(r) for r in df.select(
        ledger.document_number(F.col("id")), ledger.display_label(F.col("name")),
        ledger.warehouse_label(F.col("name")), ledger.year_month_label(F.lit("2024"), F.lit(3)),
    ).collect()]
    assert got == [
        ("0000000001", "Gl Accounts", "Gl Accounts", "2024-03"),
        ("12345678901", "Dim Company Code", "Company Code", "2024-03"),
    ]


def test_schema_types():
    assert schemas.JOURNAL_LINES["amount_local"].dataType == schemas.MONEY
    assert schemas.POSTING_DOCUMENTS["fx_rate"].dataType == schemas.RATE
    assert [f.name for f in schemas.FACT_JOURNAL_LINE.fields][:3] == ["line_id", "document_number", "line_item"]


def test_percentages_are_rounded_once(spark):
    rows = [("1204999.96", "10000000.00"), ("1234499.96", "10000000.00"), ("-1205000.00", "10000000.00"), ("1.00", "3.00"), ("2.00", "0.00")]
    df = spark.createDataFrame([(Decimal(a), Decimal(b)) for a, b in rows], "part decimal(28,2), whole decimal(28,2)")
    got = df.select(money.margin_percent(F.col("part"), F.col("whole")), money.share_percent(F.col("part"), F.col("whole"))).collect()
    assert [r[0] for r in got] == [Decimal(x) for x in ("12.0", "12.3", "-12.1", "33.3", "0.0")]
    assert [r[1] for r in got] == [Decimal("12.05"), Decimal("12.34"), Decimal("-12.05"), Decimal("33.33"), None]
