"""Posting rules on small made-up documents, and invariants over a generated table."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from source_tables import SF0001
from ledger_rows import documents, master
from ledgerspark import schemas
from ledgerspark.operators import dimensions, posting
from ledgerspark.plans import warehouse as jobs
from ledgerspark.sources.tables import SourceTables


@pytest.fixture(scope="module")
def dims(spark):
    return dimensions.build_dimensions(spark, master(spark))


def keys_of(dims, code_column, key_column, codes):
    rows = dims.collect()
    return {r[key_column] for r in rows if r[code_column] in codes}


def post(spark, dims, rows):
    run = posting.post_documents(documents(spark, rows), dims)
    return run.fact.orderBy("document_number", "line_item").collect(), dict(
        (r["doc_id"], r["reason"]) for r in run.quarantine.collect()
    )


def test_two_balanced_lines_per_document(spark, dims):
    fact, rejected = post(spark, dims, [dict(doc_id=1, base_amount=123.45)])
    assert not rejected
    assert [(r["line_item"], r["debit_credit"]) for r in fact] == [(1, "D"), (2, "C")]
    assert fact[0]["amount_local"] == fact[1]["amount_local"] == D("123.45")
    assert fact[0]["document_number"] == "0000000001"


def test_cap_comes_before_conversion(spark, dims):
    fact, _ = post(spark, dims, [dict(company_code="0932", base_amount=6_000_000, fx_rate=1.18, usd_rate=1.10)])
    assert fact[0]["amount_local"] == D("5900000.00")
    assert fact[0]["amount_usd"] == D("5500000.00")


def test_conversion_rounds_half_up(spark, dims):
    fact, _ = post(spark, dims, [dict(company_code="0932", base_amount=0.10, fx_rate=1.15, usd_rate=1.05)])
    assert fact[0]["amount_local"] == D("0.12")
    assert fact[0]["amount_usd"] == D("0.11")


def test_euro_companies_ignore_the_local_rate(spark, dims):
    fact, _ = post(spark, dims, [dict(company_code="0417", base_amount=10, fx_rate=1.17)])
    assert fact[0]["amount_local"] == D("10.00")


def test_long_document_ids_keep_every_digit(spark, dims):
    fact, _ = post(spark, dims, [dict(doc_id=12345678901)])
    assert fact[0]["document_number"] == "12345678901"


def test_leap_day_posts_into_february(spark, dims):
    fact, _ = post(spark, dims, [dict(posting_date=dt.date(2024, 2, 29))])
    assert fact[0]["fiscal_period_key"] == 26


def test_account_rules_by_category(spark, dims):
    gl = dims.gl_account
    revenue = keys_of(gl, "account_type", "gl_account_key", {"Revenue"})
    expense = keys_of(gl, "account_type", "gl_account_key", {"Expense"})
    asset = keys_of(gl, "account_type", "gl_account_key", {"Asset"})
    liability = keys_of(gl, "account_type", "gl_account_key", {"Liability"})
    lowest = {line: min(keys_of(gl, "fs_line_item", "gl_account_key", {line})) for line in ["Receivables", "Payables", "PPE", "Cash"]}
    rows = [dict(doc_id=i, doc_type=t) for i, t in enumerate(["BB", "PB", "WT", "HE", "PY"] * 20, start=1)]
    fact, rejected = post(spark, dims, rows)
    assert not rejected
    by_doc = {}
    for r in fact:
        by_doc.setdefault(int(r["document_number"]), {})[r["debit_credit"]] = r["gl_account_key"]
    for doc_id, sides in by_doc.items():
        doc_type = rows[doc_id - 1]["doc_type"]
        if doc_type == "BB":
            assert sides["D"] == lowest["Receivables"] and sides["C"] in revenue
        elif doc_type == "PB":
            assert sides["D"] in expense and sides["C"] == lowest["Payables"]
        elif doc_type == "WT":
            assert (sides["D"], sides["C"]) == (lowest["PPE"], lowest["Cash"])
        else:
            assert sides["D"] in expense | asset and sides["C"] in revenue | liability


def test_quarantine_names_the_first_failed_rule(spark, dims):
    rows = [
        dict(doc_id=1, company_code="1000 ", base_amount=-5),
        dict(doc_id=2, cost_center=None),
        dict(doc_id=3, profit_center="pc100"),
        dict(doc_id=4, doc_type="XX"),
        dict(doc_id=5, posting_date=dt.date(2021, 12, 31)),
        dict(doc_id=6, posting_date=None),
        dict(doc_id=7, base_amount=None),
        dict(doc_id=8, base_amount=-0.01),
        dict(doc_id=9, usd_rate=None),
        dict(doc_id=10, company_code="0932", fx_rate=None),
        dict(doc_id=11, company_code="0417", fx_rate=None),
        dict(doc_id=12, base_amount=0),
        dict(doc_id=13, base_amount=99_000_000),
    ]
    fact, rejected = post(spark, dims, rows)
    assert rejected == {
        1: "unknown_company", 2: "unknown_cost_center", 3: "unknown_profit_center",
        4: "unknown_doc_type", 5: "date_outside_calendar", 6: "date_outside_calendar",
        7: "bad_amount", 8: "bad_amount", 9: "missing_rate", 10: "missing_rate",
    }
    assert sorted({int(r["document_number"]) for r in fact}) == [11, 12, 13]


def test_earliest_delivery_counts(spark, dims):
    early = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    late = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [
        dict(doc_id=5, base_amount=20, entered_at=late),
        dict(doc_id=5, base_amount=10, entered_at=early),
        dict(doc_id=5, base_amount=10, entered_at=early),
    ]
    fact, _ = post(spark, dims, rows)
    assert len(fact) == 2 and fact[0]["amount_local"] == D("10.00")


def test_generated_table_invariants(spark):
    src = SourceTables(spark, SF0001)
    dims = dimensions.build_dimensions(spark, src.master())
    run = posting.post_documents(src.posting_documents, dims)
    fact = run.fact
    distinct_ids = src.posting_documents.select("doc_id").distinct().count()
    audit = {r["outcome"]: r["documents"] for r in run.audit.collect()}
    assert sum(audit.values()) == distinct_ids
    assert fact.count() == 2 * audit["posted"]
    per_doc = fact.groupBy("document_number").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("debit_credit") == "D", F.col("amount_local"))).alias("d"),
        F.sum(F.when(F.col("debit_credit") == "C", F.col("amount_local"))).alias("c"),
    )
    assert per_doc.where((F.col("n") != 2) | (F.col("d") != F.col("c"))).count() == 0
    for dim, key in [
        (dims.company_code, "company_code_key"), (dims.gl_account, "gl_account_key"),
        (dims.cost_center, "cost_center_key"), (dims.profit_center, "profit_center_key"),
        (dims.document_type, "doc_type_key"), (dims.fiscal_period, "fiscal_period_key"),
    ]:
        assert fact.join(dim, key, "left_anti").count() == 0
    periods = fact.join(dims.fiscal_period.select("fiscal_period_key", "period_start_date", "period_end_date"), "fiscal_period_key")
    assert periods.where(~F.col("posting_date").between(F.col("period_start_date"), F.col("period_end_date"))).count() == 0


def test_postings_do_not_depend_on_partitioning(spark):
    src = SourceTables(spark, SF0001)
    dims = dimensions.build_dimensions(spark, src.master())
    few = posting.post_documents(src.posting_documents.repartition(2), dims).fact
    many = posting.post_documents(src.posting_documents.repartition(13, "doc_type"), dims).fact
    assert few.exceptAll(many).count() == 0 and many.exceptAll(few).count() == 0


def test_post_documents_job_writes_the_fact_and_quarantine(spark, scratch):
    fact = jobs.post_documents(spark, SF0001, scratch)
    rejected = spark.read.parquet(f"{scratch}/posting_quarantine")
    assert fact.columns == [f.name for f in schemas.FACT_GL_POSTING.fields]
    docs = SourceTables(spark, SF0001).posting_documents.select("doc_id").distinct().count()
    assert fact.select("document_number").distinct().count() + rejected.count() == docs
    first = sorted(tuple(r) for r in fact.collect())
    again = sorted(tuple(r) for r in jobs.post_documents(spark, SF0001, scratch).collect())
    assert again == first


def test_posted_balance_is_balanced(spark):
    row = jobs.posted_ledger_balance(spark, SF0001).first()
    assert row["balanced"] and row["debits"] == row["credits"]


def test_posted_trial_balance_nets_to_zero_per_company(spark):
    balances = jobs.posted_trial_balance(spark, SF0001)
    per_company = balances.groupBy("company_code").agg(F.sum("balance").alias("net"))
    assert per_company.where(F.col("net") != 0).count() == 0
    assert balances.count() > 0


def test_posting_rules_list_the_pools(spark):
    rules = jobs.posting_rules(spark, SF0001).collect()
    by_type = {}
    for r in rules:
        by_type.setdefault((r["category"], r["debit_credit"]), set()).add((r["account_type"], r["gl_account"]))
    accounts = spark.read.parquet(f"{SF0001}/gl_accounts.parquet").collect()
    lowest = lambda line: min(a["gl_account"] for a in accounts if a["fs_line_item"] == line)
    assert {code for _, code in by_type[("AR", "D")]} == {lowest("Receivables")}
    assert {t for t, _ in by_type[("AR", "C")]} == {"Revenue"}
    assert {t for t, _ in by_type[("AP", "D")]} == {"Expense"}
    assert {code for _, code in by_type[("Asset", "C")]} == {lowest("Cash")}
    assert {t for t, _ in by_type[("GL", "D")]} == {"Expense", "Asset"}
    assert {t for t, _ in by_type[("Payroll", "C")]} == {"Revenue", "Liability"}
    positions = {}
    for r in rules:
        positions.setdefault((r["doc_type"], r["debit_credit"]), []).append(r["position"])
    assert all(sorted(p) == list(range(len(p))) for p in positions.values())
