"""Each report job against its reference SQL, run by DuckDB over the same Parquet tables."""

import decimal

import duckdb
import pytest

from source_tables import ODD, SF0001
from ledgerspark.plans import controlling
from ledgerspark.plans import reports as jobs

TABLES = [
    "company_codes", "gl_accounts", "cost_centers", "profit_centers",
    "document_types", "posting_documents", "journal_lines",
]

CASES = [
    ("revenue_by_period", jobs.revenue_by_period, jobs.REVENUE_BY_PERIOD_SQL),
    ("revenue_by_period_usd", jobs.revenue_by_period_usd, jobs.REVENUE_BY_PERIOD_USD_SQL),
    ("revenue_by_company", jobs.revenue_by_company, jobs.REVENUE_BY_COMPANY_SQL),
    ("expense_by_category", jobs.expense_by_category, jobs.EXPENSE_BY_CATEGORY_SQL),
    ("cost_center_spend", jobs.cost_center_spend, jobs.COST_CENTER_SPEND_SQL),
    ("profit_center_performance", jobs.profit_center_performance, jobs.PROFIT_CENTER_PERFORMANCE_SQL),
    ("document_type_summary", jobs.document_type_summary, jobs.DOCUMENT_TYPE_SUMMARY_SQL),
    ("monthly_balance_check", jobs.monthly_balance_check, jobs.MONTHLY_BALANCE_CHECK_SQL),
    ("quarterly_revenue_by_segment", jobs.quarterly_revenue_by_segment, jobs.QUARTERLY_REVENUE_BY_SEGMENT_SQL),
    ("trial_balance", jobs.trial_balance, jobs.TRIAL_BALANCE_SQL),
    ("cumulative_account_balance", jobs.cumulative_account_balance, jobs.CUMULATIVE_ACCOUNT_BALANCE_SQL),
    ("monthly_balance_by_company", jobs.monthly_balance_by_company, jobs.MONTHLY_BALANCE_BY_COMPANY_SQL),
    ("cost_center_monthly_spend", jobs.cost_center_monthly_spend, jobs.COST_CENTER_MONTHLY_SPEND_SQL),
    ("largest_documents", jobs.largest_documents, jobs.LARGEST_DOCUMENTS_SQL),
    ("document_balance_check", jobs.document_balance_check, jobs.DOCUMENT_BALANCE_CHECK_SQL),
    ("duplicate_journal_lines", jobs.duplicate_journal_lines, jobs.DUPLICATE_JOURNAL_LINES_SQL),
    ("late_entries_by_period", jobs.late_entries_by_period, jobs.LATE_ENTRIES_BY_PERIOD_SQL),
    ("ledger_balance", jobs.ledger_balance, jobs.LEDGER_BALANCE_SQL),
    ("financial_kpis", jobs.financial_kpis, jobs.FINANCIAL_KPIS_SQL),
    ("financial_kpis_by_company", jobs.financial_kpis_by_company, jobs.FINANCIAL_KPIS_BY_COMPANY_SQL),
    ("monthly_trend", jobs.monthly_trend, jobs.MONTHLY_TREND_SQL),
    ("entity_revenue_ranking", jobs.entity_revenue_ranking, jobs.ENTITY_REVENUE_RANKING_SQL),
    ("expense_share", jobs.expense_share, jobs.EXPENSE_SHARE_SQL),
    ("currency_summary", jobs.currency_summary, jobs.CURRENCY_SUMMARY_SQL),
    ("cash_flow_statement", jobs.cash_flow_statement, jobs.CASH_FLOW_STATEMENT_SQL),
    ("close_fiscal_year", jobs.close_fiscal_year, jobs.CLOSE_FISCAL_YEAR_SQL),
    ("financial_statements", jobs.financial_statements, jobs.FINANCIAL_STATEMENTS_SQL),
    ("age_open_items", jobs.age_open_items, jobs.AGE_OPEN_ITEMS_SQL),
    ("draw_audit_sample", controlling.draw_audit_sample, controlling.DRAW_AUDIT_SAMPLE_SQL),
    ("segment_balance_sheet", controlling.segment_balance_sheet, controlling.SEGMENT_BALANCE_SHEET_SQL),
    ("allocate_overheads", controlling.allocate_overheads, controlling.ALLOCATE_OVERHEADS_SQL),
]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con


def canonical(rows):
    def cell(value):
        if isinstance(value, decimal.Decimal):
            return ("d", str(value))
        return (type(value).__name__, str(value))

    return sorted(tuple(cell(v) for v in row) for row in rows)


@pytest.mark.parametrize("folder", [SF0001, ODD], ids=["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, folder, name, job, sql):
    got = job(spark, folder).collect()
    expected = duck(folder).execute(sql).fetchall()
    assert canonical(got) == canonical(expected)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_columns_are_distinct_and_lower_case(spark, name, job, sql):
    columns = job(spark, SF0001).columns
    assert len(set(columns)) == len(columns)
    assert all(c == c.lower() for c in columns)


def test_sorted_reports_come_out_in_order(spark):
    pnl = jobs.revenue_by_period(spark, ODD).collect()
    keys = [(r["fiscal_year"], r["calendar_month"]) for r in pnl]
    assert keys == sorted(keys)
    entities = jobs.revenue_by_company(spark, ODD).collect()
    keys = [(-r["revenue"], r["company_code"]) for r in entities]
    assert keys == sorted(keys)
    ranking = jobs.entity_revenue_ranking(spark, ODD).collect()
    assert [r["revenue"] for r in ranking] == sorted(r["revenue"] for r in ranking)
    assert all(r["revenue"] > 0 for r in ranking)
