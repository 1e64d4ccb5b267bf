"""Allocations, audit samples and the history of profit centers, on small ledgers made up for the tests."""

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledger_rows import journal, master
from ledgerspark import schemas
from ledgerspark.operators.allocation import segment_balance_sheet
from ledgerspark.operators.sampling import monetary_unit_sample
from ledgerspark.plans import controlling
from ledgerspark.plans.warehouse import Warehouse, load_ledger

WAGES, TILL = "845000", "101200"


def with_headquarters(spark):
    centers = [(f"CC{i}", f"Center {i}", "Any", None, area) for i, area in enumerate(["Headquarters", "Shops", "Shops", None])]
    return replace(master(spark), cost_centers=spark.createDataFrame(centers, schemas.COST_CENTERS))


def test_overheads_add_up_and_are_posted_once(spark, scratch):
    costs = [("CC0", 100), ("CC1", 1), ("CC2", 1), ("CC3", 1)]
    rows = [{"gl_account": WAGES, "cost_center": c, "amount_local": a} for c, a in costs]
    # a month in which only headquarters has costs keeps them
    rows.append({"gl_account": WAGES, "cost_center": "CC0", "amount_local": 5, "posting_date": dt.date(2024, 2, 1)})
    load_ledger(journal(spark, rows), with_headquarters(spark), scratch)
    for _ in range(2):
        found = controlling.post_overheads(spark, scratch)
    got = {(r.calendar_month, r.cost_center): str(r.allocated) for r in found.collect()}
    assert got == {(1, "CC0"): "-100.00", (1, "CC1"): "33.34", (1, "CC2"): "33.33", (1, "CC3"): "33.33", (2, "CC0"): "0.00"}
    posted = Warehouse(spark, scratch).read("fact_overhead_posting", schemas.FACT_GL_POSTING).orderBy("line_item").collect()
    assert [(r.document_number, r.debit_credit, str(r.amount_local)) for r in posted] == [
        ("OH-0417-2024-01", side, amount) for side, amount in [("C", "100.00"), ("D", "33.34"), ("D", "33.33"), ("D", "33.33")]
    ]
    assert {(r.posting_date, r.fiscal_period_key) for r in posted} == {(dt.date(2024, 1, 31), 25)}
    assert all(r[k] is not None for r in posted for k in ("company_code_key", "gl_account_key", "cost_center_key", "doc_type_key"))


def test_sample_points_of_large_and_small_lines(spark):
    amounts = [49_999.99, 0.01, 0, 99_999.99, 350_000, 0.01]
    rows = [{"line_id": 10 * i, "amount_local": a} for i, a in enumerate(amounts)] + [{"line_id": 5, "debit_credit": "C", "amount_local": 9_000_000}]
    lines = journal(spark, rows)
    found = {r.line_id: (str(r.running_total), r.points) for r in monetary_unit_sample(lines.repartition(5)).collect()}
    assert found == {10: ("50000.00", 1), 40: ("499999.99", 4)}
    assert monetary_unit_sample(lines.limit(0)).count() == 0
    every = monetary_unit_sample(lines, Decimal("0.01"), Decimal("0.01")).agg(F.sum("points")).first()[0]
    assert every == 50_000_000


def test_cents_left_over_go_to_the_first_segments(spark):
    document = [("702000", "PC017", 1, "C"), ("702000", "PC044", 1, "C"), ("811000", "PC044", 1, "D"), (TILL, None, 0.02, "D"), (TILL, "PC017", 10, "D")]
    rows = [{"gl_account": a, "profit_center": p, "amount_local": v, "debit_credit": s} for a, p, v, s in document]
    # documents without revenue or expenses
    rows += [{"document_number": n, "gl_account": TILL, "profit_center": p, "amount_local": 7, "debit_credit": "C", "posting_date": dt.date(2025, 1, 1)} for n, p in [("2", None), ("3", "PC044")]]
    data = master(spark)
    found = segment_balance_sheet(journal(spark, rows), data.gl_accounts, data.profit_centers).collect()
    got = {(r.fiscal_year, r.segment): str(r.balance) for r in found}
    # two thirds to one: 10.00 is shared 6.67 to 3.33 and 0.02 is shared 0.02 to 0.00, cents left over included
    assert got == {
        ("2024", "Athletes"): "6.69", ("2024", "Commuters"): "3.33", ("2025", "Athletes"): "-0.31", ("2025", "Commuters"): "3.33", ("2025", ""): "-7.00",
    }


def test_versions_of_profit_centers(spark, scratch):
    first, columns = master(spark), schemas.PROFIT_CENTERS
    moved = spark.createDataFrame([("PC017", "City bikes", "Athletes", "Everyday"), ("PC044", "Race bikes", "Athletes", "Sport"), ("PC050", "Tandems", None, None)], columns)
    controlling.change_profit_centers(spark, first.profit_centers, dt.date(2022, 1, 1), scratch)
    for _ in range(2):
        versions = controlling.change_profit_centers(spark, moved, dt.date(2024, 1, 1), scratch)
    got = sorted((r.profit_center_version_key, r.profit_center, r.segment, r.valid_from.year, str(r.valid_to)) for r in versions.collect())
    assert got == [
        (1, "PC017", "Commuters", 1900, "2023-12-31"), (2, "PC044", "Athletes", 1900, "9999-12-31"),
        (3, "PC017", "Athletes", 2024, "9999-12-31"), (4, "PC050", None, 1900, "9999-12-31"),
    ]
    with pytest.raises(ValueError, match="already"):
        controlling.change_profit_centers(spark, first.profit_centers, dt.date(2023, 1, 1), scratch)
    days = [dt.date(2023, 12, 31), dt.date(2024, 1, 1)]
    lines = journal(spark, [{"posting_date": d, "debit_credit": "C", "amount_local": 3} for d in days] + [{"profit_center": None}])
    load_ledger(lines, replace(first, profit_centers=moved), scratch, versions=versions)
    fact = Warehouse(spark, scratch).read("fact_journal_line", schemas.FACT_VERSIONED_LINE)
    assert {r.line_id: r.profit_center_version_key for r in fact.collect()} == {1: 1, 2: 3, 3: None}
    found = {tuple(map(str, r)) for r in controlling.segment_revenue_then_and_now(spark, scratch).collect()}
    assert found == {("2023", "4", "Commuters", "3.00", "0.00"), ("2023", "4", "Athletes", "0.00", "3.00"), ("2024", "1", "Athletes", "3.00", "3.00")}
