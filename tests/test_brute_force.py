"""Queries without reference SQL, checked against plain pandas and Decimal versions."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from source_tables import ODD, SF0001
from ledgerspark.plans import warehouse as jobs

FOLDERS = pytest.mark.parametrize("folder", [SF0001, ODD], ids=["sf0.001", "odd"])
START, END = dt.date(2022, 1, 1), dt.date(2025, 12, 31)
CAP = Decimal("5000000.00")
CENT = Decimal("0.01")


def table(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def codes(folder, name, column):
    return set(table(folder, name)[column].dropna())


def earliest(folder):
    docs = table(folder, "posting_documents")
    return docs.sort_values(["doc_id", "entered_at"], kind="mergesort").groupby("doc_id").head(1)


def missing(value):
    return value is None or (isinstance(value, float) and pd.isna(value)) or value is pd.NaT


def posting_reason(row, companies, currency, centers, profits, types):
    if missing(row.company_code) or row.company_code not in companies:
        return "unknown_company"
    if missing(row.cost_center) or row.cost_center not in centers:
        return "unknown_cost_center"
    if missing(row.profit_center) or row.profit_center not in profits:
        return "unknown_profit_center"
    if missing(row.doc_type) or row.doc_type not in types:
        return "unknown_doc_type"
    if missing(row.posting_date) or not START <= row.posting_date <= END:
        return "date_outside_calendar"
    if missing(row.base_amount) or row.base_amount < 0:
        return "bad_amount"
    if missing(row.usd_rate) or (currency[row.company_code] == "GBP" and missing(row.fx_rate)):
        return "missing_rate"
    return None


@FOLDERS
def test_posting_matches_brute_force(spark, folder):
    master = table(folder, "company_codes")
    currency = dict(zip(master.company_code, master.currency))
    centers = codes(folder, "cost_centers", "cost_center")
    profits = codes(folder, "profit_centers", "profit_center")
    types = codes(folder, "document_types", "doc_type")
    expected_reasons, expected_amounts = {}, {}
    for row in earliest(folder).itertuples(index=False):
        reason = posting_reason(row, set(currency), currency, centers, profits, types)
        if reason:
            expected_reasons[int(row.doc_id)] = reason
            continue
        base = min(Decimal(row.base_amount), CAP)
        local = base
        if currency[row.company_code] == "GBP":
            local = (base * Decimal(row.fx_rate)).quantize(CENT, ROUND_HALF_UP)
        usd = (base * Decimal(row.usd_rate)).quantize(CENT, ROUND_HALF_UP)
        expected_amounts[f"{int(row.doc_id):010d}"] = (local, usd)
    got_reasons = {r["doc_id"]: r["reason"] for r in jobs.posting_quarantine(spark, folder).collect()}
    assert got_reasons == expected_reasons
    fact = jobs.post_documents(spark, folder).collect()
    got_amounts = {}
    for r in fact:
        got_amounts.setdefault(r["document_number"], set()).add((r["amount_local"], r["amount_usd"]))
    assert {k: v.pop() for k, v in got_amounts.items() if len(v) == 1} == expected_amounts
    assert len(fact) == 2 * len(expected_amounts)


def journal_reason(row, companies, accounts, centers, profits, types):
    if row.company_code not in companies:
        return "unknown_company"
    if row.gl_account not in accounts:
        return "unknown_account"
    if not missing(row.cost_center) and row.cost_center not in centers:
        return "unknown_cost_center"
    if not missing(row.profit_center) and row.profit_center not in profits:
        return "unknown_profit_center"
    if row.doc_type not in types:
        return "unknown_doc_type"
    if not START <= row.posting_date <= END:
        return "date_outside_calendar"
    if row.debit_credit not in ("D", "C"):
        return "bad_side"
    if missing(row.amount_local) or missing(row.amount_usd) or row.amount_local < 0 or row.amount_usd < 0:
        return "bad_amount"
    return None


@FOLDERS
def test_journal_quarantine_matches_brute_force(spark, folder):
    lines = table(folder, "journal_lines").drop_duplicates("line_id")
    sets = [
        codes(folder, "company_codes", "company_code"),
        codes(folder, "gl_accounts", "gl_account"),
        codes(folder, "cost_centers", "cost_center"),
        codes(folder, "profit_centers", "profit_center"),
        codes(folder, "document_types", "doc_type"),
    ]
    expected = {}
    for row in lines.itertuples(index=False):
        reason = journal_reason(row, *sets)
        if reason:
            expected[int(row.line_id)] = (row.document_number, reason)
    got = {r["line_id"]: (r["document_number"], r["reason"]) for r in jobs.journal_quarantine(spark, folder).collect()}
    assert got == expected
    audit = {r["outcome"]: r["lines"] for r in jobs.load_audit(spark, folder).collect()}
    assert audit.pop("loaded") == len(lines) - len(expected)
    assert audit == pd.Series([reason for _, reason in expected.values()]).value_counts().to_dict()


@FOLDERS
def test_percentile_ranks_within_tolerance(spark, folder):
    docs = earliest(folder)
    docs = docs[docs.base_amount.notna() & docs.doc_type.isin(codes(folder, "document_types", "doc_type"))]
    got = {r["doc_type"]: r for r in jobs.document_amount_percentiles(spark, folder).collect()}
    assert set(got) == set(docs.doc_type)
    for doc_type, group in docs.groupby("doc_type"):
        amounts = sorted(Decimal(a) for a in group.base_amount)
        n = len(amounts)
        assert got[doc_type]["documents"] == n
        tolerance = max(0.01 * n, 1)
        for name, q in [("p50", 0.5), ("p90", 0.9), ("p99", 0.99)]:
            value = got[doc_type][name]
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert ranks and min(abs(r - q * n) for r in ranks) <= tolerance


@FOLDERS
def test_redelivered_documents_match_brute_force(spark, folder):
    docs = table(folder, "posting_documents")
    grouped = docs.groupby("doc_id").entered_at.agg(["count", "min", "max"])
    grouped = grouped[grouped["count"] >= 2]
    got = {r["doc_id"]: r["deliveries"] for r in jobs.redelivered_documents(spark, folder).collect()}
    assert got == {int(k): int(v) for k, v in grouped["count"].items()}


@FOLDERS
def test_period_close_status_matches_brute_force(spark, folder):
    lines = table(folder, "journal_lines").drop_duplicates("line_id")
    sets = [
        codes(folder, "company_codes", "company_code"),
        codes(folder, "gl_accounts", "gl_account"),
        codes(folder, "cost_centers", "cost_center"),
        codes(folder, "profit_centers", "profit_center"),
        codes(folder, "document_types", "doc_type"),
    ]
    months = {}
    for row in lines.itertuples(index=False):
        if not START <= row.posting_date <= END:
            continue
        month = (str(row.posting_date.year), row.posting_date.month)
        docs = months.setdefault(month, {"lines": 0, "late": 0, "rejected": 0, "docs": {}})
        docs["lines"] += 1
        month_end = (pd.Timestamp(row.posting_date) + pd.offsets.MonthEnd(0)).date()
        docs["late"] += int(row.entered_at.tz_convert("UTC").date() > month_end)
        docs["rejected"] += int(journal_reason(row, *sets) is not None)
        sides = docs["docs"].setdefault(row.document_number, [Decimal(0), Decimal(0)])
        if not missing(row.amount_local) and row.debit_credit in ("D", "C"):
            sides[0 if row.debit_credit == "D" else 1] += Decimal(row.amount_local)
    expected = {
        month: (v["lines"], len(v["docs"]), sum(1 for d, c in v["docs"].values() if d != c), v["late"], v["rejected"])
        for month, v in months.items()
    }
    got = {
        (r["fiscal_year"], r["calendar_month"]): (r["lines"], r["documents"], r["unbalanced_documents"], r["late_lines"], r["rejected_lines"])
        for r in jobs.period_close_status(spark, folder).collect()
    }
    assert got == expected
