"""Surrogate keys, key validation and the fiscal calendar."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledger_rows import master
from ledgerspark import schemas
from ledgerspark.functions.calendar import FiscalCalendar
from ledgerspark.operators import dimensions
from ledgerspark.plans import warehouse as jobs
from source_tables import SF0001


def test_keys_follow_code_point_order(spark):
    rows = [("a", "x", "GL"), ("É", "x", "GL"), ("B", "x", "GL"), ("0810", "x", "GL")]
    df = spark.createDataFrame(rows, schemas.DOCUMENT_TYPES)
    got = [(r["doc_type_key"], r["doc_type"]) for r in dimensions.dim_document_type(df).orderBy("doc_type_key").collect()]
    assert got == [(1, "0810"), (2, "B"), (3, "a"), (4, "É")]


def test_columns_are_copied_unchanged(spark):
    rows = [(" 1000", "Name & Co.", "Land", "EUR", None)]
    df = spark.createDataFrame(rows, schemas.COMPANY_CODES)
    got = dimensions.dim_company_code(df).first()
    assert tuple(got) == (1, " 1000", "Name & Co.", "Land", "EUR", None)


@pytest.mark.parametrize("codes", [["A", "A", "B"], ["A", None]])
def test_null_or_repeated_codes_raise(spark, codes):
    df = spark.createDataFrame([(c, "x", "y", "z") for c in codes], schemas.PROFIT_CENTERS)
    with pytest.raises(dimensions.MasterDataError):
        dimensions.dim_profit_center(df)


def test_fiscal_calendar(spark):
    periods = dimensions.dim_fiscal_period(spark, FiscalCalendar()).orderBy("fiscal_period_key").collect()
    assert len(periods) == 48
    assert [p["fiscal_period_key"] for p in periods] == list(range(1, 49))
    feb = periods[25]
    assert (feb["fiscal_year"], feb["fiscal_period"], feb["month_name"]) == ("2024", "002", "February")
    assert feb["period_end_date"] == dt.date(2024, 2, 29)
    assert periods[-1]["period_end_date"] == dt.date(2025, 12, 31)
    assert {p["calendar_quarter"] for p in periods[:3]} == {1}


def test_dimension_job_writes_and_validates(spark, scratch):
    dim = jobs.dim_gl_account(spark, SF0001, scratch)
    source = spark.read.parquet(f"{SF0001}/gl_accounts.parquet")
    assert dim.count() == source.count()
    assert sorted(r["gl_account_key"] for r in dim.collect()) == list(range(1, source.count() + 1))
    assert dim.columns == [f.name for f in schemas.DIM_GL_ACCOUNT.fields]


def test_build_dimensions_from_master(spark):
    dims = dimensions.build_dimensions(spark, master(spark))
    assert dims.company_code.count() == 2
    assert set(dims.tables()) == {
        "dim_company_code", "dim_gl_account", "dim_cost_center",
        "dim_profit_center", "dim_fiscal_period", "dim_document_type",
    }


def test_numbering_matches_code_point_order_across_partitions(spark):
    import random
    import string

    from ledgerspark.operators.dimensions import ordinal_keys

    rng = random.Random(3)
    alphabet = string.ascii_letters + string.digits + "éÉ ß"
    codes = sorted({"".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(5000)})
    df = spark.createDataFrame([(c,) for c in codes], "code string").repartition(11)
    got = {r["code"]: r["k"] for r in ordinal_keys(df, "code", "k").collect()}
    expected = {c: i + 1 for i, c in enumerate(sorted(codes, key=lambda c: c.encode("utf-8")))}
    assert got == expected


def test_keys_follow_the_codes_of_a_table_in_several_files(spark, scratch):
    codes = F.format_string("CC%06d", (F.col("id") * 7919) % 40_009)
    names = [f.name for f in schemas.COST_CENTERS if f.name != "cost_center"]
    table = spark.range(40_009).select(codes.alias("cost_center"), *(F.concat(F.lit(n), F.col("id")).alias(n) for n in names))
    table.repartition(4).write.parquet(f"{scratch}/cost_centers")
    read = spark.read.parquet(f"{scratch}/cost_centers").repartition(4)
    got = dimensions.conform_dimension(read, dimensions.COST_CENTER).select("cost_center", "cost_center_key").toPandas()
    got = got.sort_values("cost_center")
    assert got.cost_center_key.tolist() == list(range(1, 40_010))
