"""Seeded stand-in postings: determinism and distributions."""

from decimal import Decimal

from pyspark.sql import functions as F

from source_tables import SF0001
from ledgerspark.plans import warehouse as jobs


def test_synthesized_postings(spark):
    n = 4000
    fact = jobs.synthesize_postings(spark, SF0001, n=n, seed=42).cache()
    assert fact.count() == 2 * n
    numbers = sorted(r[0] for r in fact.select("document_number").distinct().collect())
    assert numbers[0] == "0000000001" and numbers[-1] == f"{n:010d}" and len(numbers) == n
    debit = fact.where(F.col("debit_credit") == "D")
    assert debit.where(F.col("amount_local") > Decimal("5900000.00")).count() == 0
    tax_null = debit.where(F.col("tax_code").isNull()).count() / n
    ref_null = debit.where(F.col("reference").isNull()).count() / n
    text_null = debit.where(F.col("document_header_text").isNull()).count() / n
    assert abs(tax_null - 2 / 7) < 0.04 and abs(ref_null - 0.3) < 0.04 and abs(text_null - 1 / 9) < 0.03
    assert debit.select("created_by").distinct().count() == 5
    assert debit.select("fiscal_period_key").distinct().count() == 48
    median = debit.select(F.percentile_approx("amount_usd", 0.5)).first()[0]
    assert Decimal("2000") < median < Decimal("4500")
    fact.unpersist()


def test_same_seed_same_rows_at_any_partitioning(spark):
    a = jobs.synthesize_postings(spark, SF0001, n=500, seed=7)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = jobs.synthesize_postings(spark, SF0001, n=500, seed=7)
        assert sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    c = jobs.synthesize_postings(spark, SF0001, n=500, seed=8)
    assert sorted(tuple(r) for r in a.collect()) != sorted(tuple(r) for r in c.collect())
